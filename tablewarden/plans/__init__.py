"""Jobs over the HR example: each takes a session and the folder holding
the governed tables and returns the job's result as a DataFrame."""

"""Table sources: typed scans of the governed tables, typed loads of text
uploads and generated series."""

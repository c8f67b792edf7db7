"""Training-data preparation: jobs over text, page and chat tables.

Every operator takes and returns DataFrames.  Python code that runs inside
tasks is shipped with the task, so executors need not have this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

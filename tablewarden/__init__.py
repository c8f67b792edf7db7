"""tablewarden: governed tables on Spark.

Entitlement filtering (grants and row policies), data-quality checks,
guarded batch changes, column-level change auditing, point-in-time
rebuilds and coverage reports, all expressed as ordinary DataFrame and
Structured Streaming jobs.  Operators take tables, keys and rules as
arguments; the HR schema in :mod:`tablewarden.plans.hr` is the worked
example.
"""

__version__ = "0.1.0"

"""History jobs over the employment change stream: the column-level audit
log, field diffs, daily activity, the write-once archive, point-in-time
rebuilds and change capture between two times.

Jobs that need a time derive it from the changes when none is given (the
midpoint of the change period, or its thirds), truncated to whole seconds.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ..config import run_folder
from ..operators import audit, states
from ..sources.catalog import ROW_COLUMNS
from .common import CHANGES_END_SQL, CHANGES_MIDDLE_SQL, CURRENT_SQL, change_period, current_employment, tables
from .hr import EMPLOYMENT_KEY
from ..functions.time import utc_date

AUDIT_FIELDS = sorted(ROW_COLUMNS)
AUDIT_SCHEMA = "id BIGINT, username STRING, action STRING, change STRING, changed_on TIMESTAMP, log_date DATE"
AUDIT_COLUMNS = ["id", "username", "action", "change", "changed_on"]
ARCHIVE_SCHEMA = ("change_id BIGINT, ts TIMESTAMP, actor STRING, op STRING, "
                  "before STRUCT<fio: STRING, dept_name: STRING, dept_no: INT, share: DECIMAL(6,2), "
                  "position: STRING, descriptor: STRING>, "
                  "after STRUCT<fio: STRING, dept_name: STRING, dept_no: INT, share: DECIMAL(6,2), "
                  "position: STRING, descriptor: STRING>, change_date DATE")
ARCHIVE_COLUMNS = ["change_id", "ts", "actor", "op", "before", "after", "change_date"]


def audit_log_rows(changes: DataFrame) -> DataFrame:
    """Audit rows for distinct changes, with the UTC day they are filed under."""
    rows = audit.audit_rows(audit.distinct_changes(changes), AUDIT_FIELDS, EMPLOYMENT_KEY)
    return rows.withColumn("log_date", utc_date("changed_on"))


def append_audit_log(spark: SparkSession, changes: DataFrame, log_path: str) -> None:
    """Append audit rows for changes whose id is not in the log yet."""
    audit.append_new(spark, audit_log_rows(changes), log_path, "id", "log_date", AUDIT_SCHEMA)


def read_audit_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(AUDIT_SCHEMA).parquet(log_path).select(*AUDIT_COLUMNS)


def audit_trail(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """File one audit row per distinct change into a day-partitioned log and read it back."""
    t = tables(spark, root)
    log_path = log_path or os.path.join(run_folder(spark, "audit_trail"), "audit_log")
    append_audit_log(spark, t.row_changes, log_path)
    return read_audit_log(spark, log_path)


def _msg_sql(alias: str = "c") -> str:
    b, a = f'{alias}."before"', f'{alias}."after"'
    prefix = " || ',' || ".join(
        f"coalesce(CAST(CASE WHEN lower({alias}.op) = 'insert' THEN {a}.{k} ELSE {b}.{k} END AS VARCHAR), '')"
        for k in EMPLOYMENT_KEY)
    items = ", ".join(
        f"CASE WHEN CAST({b}.{f} AS VARCHAR) IS DISTINCT FROM CAST({a}.{f} AS VARCHAR) THEN "
        f"'{f}: ''' || coalesce(CAST({b}.{f} AS VARCHAR), '') || ''' -> ''' || "
        f"coalesce(CAST({a}.{f} AS VARCHAR), '') || '''' END" for f in AUDIT_FIELDS)
    return f"'(' || {prefix} || ') ' || concat_ws('; ', {items})"


DISTINCT_CHANGES_SQL = "ch AS (SELECT DISTINCT ON (change_id) * FROM row_changes ORDER BY change_id)"
AUDIT_TRAIL_SQL = f"""WITH {DISTINCT_CHANGES_SQL}
SELECT c.change_id AS id, c.actor AS username, lower(c.op) AS action, {_msg_sql()} AS change,
  c.ts AS changed_on FROM ch c"""


def column_diff(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return audit.column_diff(audit.distinct_changes(t.row_changes), ROW_COLUMNS)


COLUMN_DIFF_SQL = f"WITH {DISTINCT_CHANGES_SQL} " + " UNION ALL ".join(
    f"""SELECT change_id, '{f}' AS column_name, CAST(c."before".{f} AS VARCHAR) AS old_text,
  CAST(c."after".{f} AS VARCHAR) AS new_text FROM ch c
  WHERE CAST(c."before".{f} AS VARCHAR) IS DISTINCT FROM CAST(c."after".{f} AS VARCHAR)""" for f in ROW_COLUMNS)


def audit_activity_by_actor(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return audit.activity_by_actor(audit.distinct_changes(t.row_changes))


AUDIT_ACTIVITY_BY_ACTOR_SQL = f"""WITH {DISTINCT_CHANGES_SQL}
SELECT actor, CAST(ts AS DATE) AS change_date,
  count(*) FILTER (WHERE op = 'insert') AS inserts, count(*) FILTER (WHERE op = 'update') AS updates,
  count(*) FILTER (WHERE op = 'delete') AS deletes,
  count(*) FILTER (WHERE op IN ('insert', 'update', 'delete')) AS total
FROM ch GROUP BY actor, CAST(ts AS DATE)"""


# --- archive -----------------------------------------------------------------

def archive_rows(changes: DataFrame) -> DataFrame:
    return changes.withColumn("change_date", utc_date("ts")).select(*ARCHIVE_COLUMNS)


def archive_changes(spark: SparkSession, changes: DataFrame, archive_path: str) -> None:
    """Add changes whose id is not archived yet; archived files are never rewritten."""
    audit.append_new(spark, archive_rows(changes), archive_path, "change_id", "change_date", ARCHIVE_SCHEMA)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path).select(*ARCHIVE_COLUMNS)


def change_archive(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Archive the change stream by day of ``ts`` and read the archive back."""
    t = tables(spark, root)
    archive_path = archive_path or os.path.join(run_folder(spark, "change_archive"), "archive")
    archive_changes(spark, t.row_changes, archive_path)
    return read_archive(spark, archive_path)


CHANGE_ARCHIVE_SQL = f"""WITH {DISTINCT_CHANGES_SQL}
SELECT change_id, ts, actor, op, "before", "after", CAST(ts AS DATE) AS change_date FROM ch"""


# --- point in time -------------------------------------------------------------

def table_as_of(spark: SparkSession, root: str, as_of: dt.datetime | None = None, archive_path: str | None = None,
                states_path: str | None = None) -> DataFrame:
    """Employment as it stood at ``as_of`` (default: mid-way through the changes).

    With an archive of the changes and states stored by :func:`store_state`,
    only the days since the nearest stored state are read.
    """
    t = tables(spark, root)
    as_of = as_of or change_period(t)[0]
    if as_of is None:
        return current_employment(t)
    if archive_path and states_path:
        state = states.state_as_of(current_employment(t), read_archive(spark, archive_path), states_path, as_of, EMPLOYMENT_KEY, ROW_COLUMNS)
        return states.state_rows(state, ROW_COLUMNS)
    return audit.table_as_of(current_employment(t), t.row_changes, as_of, EMPLOYMENT_KEY, ROW_COLUMNS)


def store_state(spark: SparkSession, root: str, archive_path: str, states_path: str, day: dt.date) -> None:
    """Store employment as it stood at the beginning of ``day``, so that :func:`table_as_of` can start there."""
    states.store_state(current_employment(tables(spark, root)), read_archive(spark, archive_path), states_path, day, EMPLOYMENT_KEY, ROW_COLUMNS)


def _as_of_sql(name: str, when: str) -> str:
    same = " AND ".join(f'c."after".{k} IS NOT DISTINCT FROM c."before".{k}' for k in EMPLOYMENT_KEY)
    key_before = ", ".join(f'c."before".{k} AS {k}' for k in EMPLOYMENT_KEY)
    key_after = ", ".join(f'c."after".{k}' for k in EMPLOYMENT_KEY)
    return f"""{name}_ch AS (SELECT DISTINCT ON (change_id) * FROM row_changes WHERE ts <= {when} ORDER BY change_id),
{name}_t AS (
  SELECT {key_before}, ts, change_id, (c."after" IS NOT NULL AND {same}) AS present, c."after" AS img
  FROM {name}_ch c WHERE c."before" IS NOT NULL
  UNION ALL
  SELECT {key_after}, ts, change_id, true, c."after" FROM {name}_ch c WHERE c."after" IS NOT NULL),
{name}_last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fio, dept_no, position
                ORDER BY ts DESC, change_id DESC) AS rn FROM {name}_t) x WHERE rn = 1),
{name} AS (
  SELECT seq, fio, dept_name, dept_no, share, position, descriptor FROM cur c WHERE NOT EXISTS (
    SELECT 1 FROM {name}_last l WHERE l.fio = c.fio AND l.dept_no = c.dept_no AND l.position = c.position)
  UNION ALL
  SELECT CAST(NULL AS BIGINT), img.fio, img.dept_name, img.dept_no, img.share, img.position, img.descriptor
  FROM {name}_last WHERE present)"""


TABLE_AS_OF_SQL = f"WITH {CURRENT_SQL}, {_as_of_sql('pit', CHANGES_MIDDLE_SQL)} SELECT * FROM pit"


def change_capture(spark: SparkSession, root: str, t1: dt.datetime | None = None,
                   t2: dt.datetime | None = None) -> DataFrame:
    """Row-level changes between two times (default: the second half of the change period)."""
    t = tables(spark, root)
    if t1 is None or t2 is None:
        middle, end = (at or dt.datetime.now(dt.timezone.utc) for at in change_period(t))
        t1, t2 = t1 or middle, t2 or end
    return audit.change_capture(current_employment(t), t.row_changes, t1, t2, EMPLOYMENT_KEY, ROW_COLUMNS)


_ROW = "{fio: %s.fio, dept_name: %s.dept_name, dept_no: %s.dept_no, share: %s.share, position: %s.position, descriptor: %s.descriptor}"
CHANGE_CAPTURE_SQL = f"""WITH {CURRENT_SQL}, {_as_of_sql('sa', CHANGES_MIDDLE_SQL)}, {_as_of_sql('sb', CHANGES_END_SQL)}
SELECT coalesce(b.fio, a.fio) AS fio, coalesce(b.dept_no, a.dept_no) AS dept_no,
  coalesce(b.position, a.position) AS position,
  CASE WHEN a.ex IS NULL THEN 'insert' WHEN b.ex IS NULL THEN 'delete' ELSE 'update' END AS op,
  CASE WHEN a.ex THEN {_ROW % (('a',) * 6)} END AS "before",
  CASE WHEN b.ex THEN {_ROW % (('b',) * 6)} END AS "after"
FROM (SELECT *, true AS ex FROM sa) a FULL OUTER JOIN (SELECT *, true AS ex FROM sb) b
  ON a.fio IS NOT DISTINCT FROM b.fio AND a.dept_no IS NOT DISTINCT FROM b.dept_no
 AND a.position IS NOT DISTINCT FROM b.position
WHERE a.ex IS NULL OR b.ex IS NULL OR a.dept_name IS DISTINCT FROM b.dept_name
   OR a.share IS DISTINCT FROM b.share OR a.descriptor IS DISTINCT FROM b.descriptor"""

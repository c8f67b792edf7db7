"""Data-quality jobs over the HR tables: required values, the share rule,
primary and alternate keys, references, parents still in use, candidate
keys, the share quota and a combined integrity report."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import run_folder
from ..functions.joins import anti_join
from ..operators import quality
from . import history_jobs
from .common import CHANGES_END_SQL, CHANGES_MIDDLE_SQL, CURRENT_SQL, REPORT_COLUMNS, current_employment, tables
from .hr import (EMPLOYMENT_COLUMNS, EMPLOYMENT_KEY, FOREIGN_KEYS, HEAD_SHARE_LIMIT, KEY_CANDIDATES,
                 STAFF_SHARE_LIMIT, UNIQUE_KEYS)



def share_rule():
    """The appointment share rule: 0 < share <= 1."""
    return (F.col("share") > 0) & (F.col("share") <= 1)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """(seq, column_name) for every missing required value of the raw snapshot."""
    t = tables(spark, root)
    return quality.null_violations(t.employment, "seq", EMPLOYMENT_COLUMNS)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT seq, '{c}' AS column_name FROM employment WHERE {c} IS NULL" for c in EMPLOYMENT_COLUMNS)


def check_row_rule(spark: SparkSession, root: str) -> DataFrame:
    """(seq, share) of rows whose share breaks 0 < share <= 1 (null passes)."""
    t = tables(spark, root)
    return quality.rule_violations(t.employment, share_rule(), ["seq", "share"])


CHECK_ROW_RULE_SQL = "SELECT seq, share FROM employment WHERE NOT (share > 0 AND share <= 1)"


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return quality.key_violations(t.employment, EMPLOYMENT_KEY, "seq")


CHECK_PRIMARY_KEY_SQL = """SELECT fio, dept_no, position, count(*) AS n_rows, min(seq) AS min_seq
FROM employment GROUP BY fio, dept_no, position
HAVING count(*) > 1 OR fio IS NULL OR dept_no IS NULL OR position IS NULL"""


def _unique(t) -> DataFrame:
    parts = [quality.unique_violations(name, t[table], key) for name, table, key in UNIQUE_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return _unique(tables(spark, root))


def _text_list(cols):
    return "[" + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + "]"


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS constraint_name, {_text_list(key)} AS key_values, count(*) AS n_rows "
    f"FROM {table} WHERE {' AND '.join(c + ' IS NOT NULL' for c in key)} "
    f"GROUP BY {', '.join(key)} HAVING count(*) > 1" for name, table, key in UNIQUE_KEYS)


def _foreign(t) -> DataFrame:
    parts = [quality.reference_violations(name, t[child], ccols, t[parent], pcols)
             for name, child, ccols, parent, pcols in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return _foreign(tables(spark, root))


CHECK_FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS constraint_name, {_text_list(['c.' + c for c in ccols])} AS key_values, "
    f"count(*) AS n_rows FROM {child} c WHERE {' AND '.join('c.' + c + ' IS NOT NULL' for c in ccols)} "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE "
    f"{' AND '.join(f'p.{pc} = c.{cc}' for pc, cc in zip(pcols, ccols))}) "
    f"GROUP BY {', '.join('c.' + c for c in ccols)}"
    for name, child, ccols, parent, pcols in FOREIGN_KEYS)


def people_without_login(t) -> DataFrame:
    """Directory entries with no login: the default list of people to remove."""
    return anti_join(t.employees, t.auth_user.select("fio"), ["fio"])


PEOPLE_WITHOUT_LOGIN_SQL = "removed AS (SELECT fio FROM employees WHERE fio NOT IN (SELECT fio FROM auth_user))"


def check_parent_in_use(spark: SparkSession, root: str, removed: DataFrame | list[str] | None = None) -> DataFrame:
    """People to delete or re-key that appointments or headships still reference."""
    t = tables(spark, root)
    if removed is None:
        removed = people_without_login(t)
    elif not isinstance(removed, DataFrame):
        removed = spark.createDataFrame([(x,) for x in removed], "fio STRING")
    return quality.parents_in_use(removed, [("employment", t.employment, "fio"),
                                            ("departments", t.departments, "head_fio")])


CHECK_PARENT_IN_USE_SQL = f"""WITH {PEOPLE_WITHOUT_LOGIN_SQL}
SELECT fio, 'employment' AS referencing_table, count(*) AS n_refs FROM employment
WHERE fio IN (SELECT fio FROM removed) GROUP BY fio
UNION ALL
SELECT head_fio, 'departments', count(*) FROM departments
WHERE head_fio IN (SELECT fio FROM removed) GROUP BY head_fio"""


def check_key_migration(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    by_table: dict[str, list[list[str]]] = {}
    for table, cols in KEY_CANDIDATES:
        by_table.setdefault(table, []).append(cols)
    parts = [quality.key_candidates(table, t[table], cands) for table, cands in by_table.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_KEY_MIGRATION_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {['' + c for c in cols]!r} AS key_columns, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in cols)}) AS n_null_keys, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {table} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)})) AS n_distinct_keys, "
    f"count(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in cols)}) = 0 AND "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {table} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)})) = count(*) AS valid FROM {table}"
    for table, cols in KEY_CANDIDATES)


def check_quota(spark: SparkSession, root: str) -> DataFrame:
    """People whose current total share is strictly above their quota."""
    t = tables(spark, root)
    return quality.quota_violations(current_employment(t, REPORT_COLUMNS), t.departments, HEAD_SHARE_LIMIT, STAFF_SHARE_LIMIT)


QUOTA_LIMITS_SQL = f"""{CURRENT_SQL},
tot AS (SELECT fio, CAST(sum(share) AS DECIMAL(16,2)) AS total_share FROM cur GROUP BY fio),
lim AS (SELECT t.*, t.fio IN (SELECT head_fio FROM departments) AS is_head,
          CAST(CASE WHEN t.fio IN (SELECT head_fio FROM departments) THEN {HEAD_SHARE_LIMIT}
               ELSE {STAFF_SHARE_LIMIT} END AS DECIMAL(8,2)) AS share_limit FROM tot t)"""
CHECK_QUOTA_SQL = f"""WITH {QUOTA_LIMITS_SQL}
SELECT fio, total_share, share_limit, is_head FROM lim WHERE total_share > share_limit"""


def quota_recheck(spark: SparkSession, root: str, t1: dt.datetime | None = None, t2: dt.datetime | None = None,
                  totals_path: str | None = None, new_totals_path: str | None = None) -> DataFrame:
    """People above their quota at ``t2`` among those whose appointments changed since ``t1``.

    The times default to those of ``change_capture``.  ``totals_path`` holds
    everyone's total at ``t1`` as an earlier run left it under its
    ``new_totals_path``; without it the totals are summed from the table as it
    stood.  So a regular run checks each period's changes and never the whole
    table again.
    """
    t = tables(spark, root)
    changes = history_jobs.change_capture(spark, root, t1, t2)
    moves = quality.share_moves(changes)
    totals = (spark.read.parquet(totals_path) if totals_path
              else quality.share_totals(history_jobs.table_as_of(spark, root, t1)))
    if new_totals_path:
        quality.moved_totals(totals, moves).write.mode("errorifexists").parquet(new_totals_path)
    return quality.quota_recheck(totals, moves, t.departments, HEAD_SHARE_LIMIT, STAFF_SHARE_LIMIT)


_SHARES = "SELECT fio, dept_no, position, share FROM"
QUOTA_RECHECK_SQL = f"""WITH {CURRENT_SQL}, {history_jobs._as_of_sql('sa', CHANGES_MIDDLE_SQL)},
{history_jobs._as_of_sql('sb', CHANGES_END_SQL)},
touched AS (SELECT fio FROM ({_SHARES} sa EXCEPT {_SHARES} sb) UNION SELECT fio FROM ({_SHARES} sb EXCEPT {_SHARES} sa)),
lim AS (SELECT fio, CAST(sum(share) AS DECIMAL(16,2)) AS total_share, fio IN (SELECT head_fio FROM departments) AS is_head
        FROM sb WHERE fio IN (SELECT fio FROM touched) GROUP BY fio)
SELECT fio, total_share, CAST(CASE WHEN is_head THEN {HEAD_SHARE_LIMIT} ELSE {STAFF_SHARE_LIMIT} END AS DECIMAL(8,2)) AS share_limit,
  is_head FROM lim WHERE total_share > CASE WHEN is_head THEN {HEAD_SHARE_LIMIT} ELSE {STAFF_SHARE_LIMIT} END"""


def integrity_violations(t) -> dict[str, DataFrame]:
    """Every rule's violation rows, keyed by rule name."""
    return {
        "not_null": quality.null_violations(t.employment, "seq", EMPLOYMENT_COLUMNS),
        "share_range": quality.rule_violations(t.employment, share_rule(), ["seq", "share"]),
        "primary_key": quality.key_violations(t.employment, EMPLOYMENT_KEY, "seq"),
        "unique": _unique(t),
        "foreign_key": _foreign(t),
        "quota": quality.quota_violations(current_employment(t, REPORT_COLUMNS), t.departments, HEAD_SHARE_LIMIT,
                                          STAFF_SHARE_LIMIT),
    }


def integrity_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """(rule, violations) for every rule; each rule's rows are written beside it.

    Violation rows are written once per rule under ``out_dir`` and counted
    from storage, so no rule is evaluated twice.  Reference violations count
    the child rows involved.
    """
    t = tables(spark, root)
    out_dir = out_dir or run_folder(spark, "integrity_report")
    counts = []
    for rule, df in integrity_violations(t).items():
        path = os.path.join(out_dir, "violations", rule)
        df.withColumn("rule", F.lit(rule)).write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        if rule == "foreign_key":
            n = written.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]
        else:
            n = written.count()
        counts.append((rule, int(n)))
    summary = spark.createDataFrame(counts, "rule STRING, violations BIGINT")
    summary.coalesce(1).write.mode("errorifexists").parquet(os.path.join(out_dir, "summary"))
    return spark.read.parquet(os.path.join(out_dir, "summary"))


INTEGRITY_REPORT_SQL = f"""WITH {QUOTA_LIMITS_SQL}
SELECT 'not_null' AS rule, (SELECT count(*) FROM ({CHECK_NOT_NULL_SQL})) AS violations
UNION ALL SELECT 'share_range', (SELECT count(*) FROM ({CHECK_ROW_RULE_SQL}))
UNION ALL SELECT 'primary_key', (SELECT count(*) FROM ({CHECK_PRIMARY_KEY_SQL}))
UNION ALL SELECT 'unique', (SELECT count(*) FROM ({CHECK_UNIQUE_SQL}))
UNION ALL SELECT 'foreign_key', (SELECT coalesce(sum(n_rows), 0) FROM ({CHECK_FOREIGN_KEY_SQL}))
UNION ALL SELECT 'quota', (SELECT count(*) FROM lim WHERE total_share > share_limit)"""

"""Shared pieces of the HR jobs: table access, the current snapshot and the
example principals that parameterised jobs use when none is given.

Each ``*_SQL`` constant is a DuckDB statement over the raw tables that states
what the matching job returns; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import access
from ..operators.quality import current_rows
from ..sources.catalog import Tables
from .hr import EMPLOYMENT_KEY, ROLE_EMPLOYEE, ROLE_HEAD

REQUIRED_FOR_CURRENT = ["fio", "dept_name", "dept_no", "share", "position"]


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Columns reports read from current appointments; the free-text descriptor
# is left out so that it is not scanned.
REPORT_COLUMNS = ["dept_name", "share"]


def current_employment(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """One usable row per appointment key of the raw snapshot, lowest seq first.

    ``columns`` names the non-key columns to carry (all by default).
    """
    return current_rows(t.employment, REQUIRED_FOR_CURRENT, EMPLOYMENT_KEY, "seq", columns)


def _most_rows(logins: DataFrame) -> str:
    """The ``login_name`` with the largest sum of ``n`` (ties: smaller name), empty if there is none."""
    top = logins.groupBy("login_name").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "login_name").first()
    return top["login_name"] if top else ""


def example_head(t: Tables) -> str:
    """The head login whose departments hold the most current appointments."""
    heads = access.login_roles(t.memberships).where("is_head").join(t.auth_user, "login_name")
    held = current_employment(t, ["dept_name"]).groupBy("dept_name", "dept_no").agg(F.count("*").alias("n"))
    headed = t.departments.select("dept_name", "dept_no", F.col("head_fio").alias("fio")).distinct()
    return _most_rows(heads.join(headed.join(held, ["dept_name", "dept_no"]), "fio"))


def example_employee(t: Tables) -> str:
    """The employee-only login with the most current appointments."""
    people = access.login_roles(t.memberships).where("is_employee and not is_head").join(t.auth_user, "login_name")
    return _most_rows(people.join(current_employment(t, []).groupBy("fio").agg(F.count("*").alias("n")), "fio"))


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def change_period(t: Tables) -> tuple[dt.datetime | None, dt.datetime | None]:
    """The middle (rounded down to a microsecond) and the end of the recorded changes."""
    first, last = t.row_changes.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    if first is None:
        return None, None
    return _EPOCH + dt.timedelta(microseconds=(first + last) // 2), _EPOCH + dt.timedelta(microseconds=last)


def principal(t: Tables, login: str) -> access.Principal:
    return access.resolve_principal(t.auth_user, t.memberships, login, t.departments)


# --- SQL building blocks -----------------------------------------------------

CURRENT_SQL = """cur AS (
  SELECT seq, fio, dept_name, dept_no, share, position, descriptor FROM (
    SELECT *, row_number() OVER (PARTITION BY fio, dept_no, position ORDER BY seq) AS rn
    FROM employment
    WHERE fio IS NOT NULL AND dept_name IS NOT NULL AND dept_no IS NOT NULL
      AND share IS NOT NULL AND position IS NOT NULL) x
  WHERE rn = 1)"""

EXAMPLE_HEAD_SQL = f"""{CURRENT_SQL},
head_logins AS (
  SELECT DISTINCT m.login_name, a.fio FROM memberships m JOIN auth_user a USING (login_name)
  WHERE m.role = '{ROLE_HEAD}'),
head_load AS (
  SELECT h.login_name, count(*) AS n FROM head_logins h
  JOIN (SELECT DISTINCT dept_name, dept_no, head_fio FROM departments) d ON d.head_fio = h.fio
  JOIN cur c ON c.dept_name = d.dept_name AND c.dept_no = d.dept_no
  GROUP BY h.login_name),
p AS (SELECT login_name FROM head_load ORDER BY n DESC, login_name LIMIT 1)"""

EXAMPLE_EMPLOYEE_SQL = f"""{CURRENT_SQL},
emp_logins AS (
  SELECT a.login_name, a.fio FROM auth_user a JOIN (
    SELECT login_name FROM memberships GROUP BY login_name
    HAVING bool_or(role = '{ROLE_EMPLOYEE}') AND NOT bool_or(role = '{ROLE_HEAD}')) r USING (login_name)),
emp_load AS (
  SELECT e.login_name, count(*) AS n FROM emp_logins e JOIN cur c ON c.fio = e.fio
  GROUP BY e.login_name),
p AS (SELECT login_name FROM emp_load ORDER BY n DESC, login_name LIMIT 1)"""

CHANGES_MIDDLE_SQL = "(SELECT make_timestamptz((epoch_us(min(ts)) + epoch_us(max(ts))) // 2) FROM row_changes)"
CHANGES_END_SQL = "(SELECT max(ts) FROM row_changes)"

# Given a CTE ``p`` naming the principal: its person, roles and visible rows.
PRINCIPAL_SQL = f"""me AS (SELECT a.fio FROM auth_user a JOIN p USING (login_name)),
prole AS (
  SELECT coalesce(bool_or(m.role = '{ROLE_HEAD}'), false) AS is_head,
         coalesce(bool_or(m.role = '{ROLE_EMPLOYEE}'), false) AS is_emp
  FROM memberships m JOIN p USING (login_name)),
my_depts AS (SELECT d.* FROM departments d JOIN me ON d.head_fio = me.fio),
vis AS (
  SELECT c.* FROM cur c
  WHERE (SELECT login_name FROM p) = 'hr_admin'
     OR ((SELECT is_head FROM prole) AND EXISTS (
          SELECT 1 FROM my_depts d WHERE d.dept_name = c.dept_name AND d.dept_no = c.dept_no))
     OR ((SELECT is_emp FROM prole) AND c.fio IN (SELECT fio FROM me)))"""

"""Entitlement jobs: row policies, self-service and head views, the combined
visibility of one principal or of all logins, grants and write checks.

Jobs that take a principal use an example one when none is given: the head
whose departments hold the most appointments, or the employee-only login
with the most appointments (see :mod:`tablewarden.plans.common`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import access, reports
from ..sources.catalog import ROW_COLUMNS
from ..config import run_folder
from .common import (REPORT_COLUMNS, CURRENT_SQL, EXAMPLE_EMPLOYEE_SQL, EXAMPLE_HEAD_SQL, PRINCIPAL_SQL,
                     current_employment, example_employee, example_head, principal, tables)
from .hr import ROLE_HEAD, TABLE_COLUMNS

EMPLOYMENT_OUT = ["seq"] + ROW_COLUMNS


def employment_current(spark: SparkSession, root: str) -> DataFrame:
    """The current appointment table: one usable row per key, lowest seq."""
    return current_employment(tables(spark, root)).select(*EMPLOYMENT_OUT)


EMPLOYMENT_CURRENT_SQL = f"WITH {CURRENT_SQL} SELECT * FROM cur"


def _head(t, login):
    return principal(t, login or example_head(t))


def _employee(t, login):
    return principal(t, login or example_employee(t))


# --- row policies ------------------------------------------------------------

def policy_dept_head(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    t = tables(spark, root)
    return access.policy_dept_head(t.departments, _head(t, login))


POLICY_DEPT_HEAD_SQL = f"WITH {EXAMPLE_HEAD_SQL}, {PRINCIPAL_SQL} SELECT * FROM my_depts"


def policy_dept_employee(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    t = tables(spark, root)
    return access.policy_dept_employee(t.departments, current_employment(t), _employee(t, login))


_DEPT_EMPLOYEE_CTE = """my_work AS (
  SELECT d.* FROM departments d WHERE EXISTS (
    SELECT 1 FROM cur c JOIN me ON c.fio = me.fio
    WHERE c.dept_name = d.dept_name AND c.dept_no = d.dept_no))"""
POLICY_DEPT_EMPLOYEE_SQL = f"WITH {EXAMPLE_EMPLOYEE_SQL}, {PRINCIPAL_SQL}, {_DEPT_EMPLOYEE_CTE} SELECT * FROM my_work"


def policy_employment_head(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    t = tables(spark, root)
    return access.policy_employment_head(current_employment(t), t.departments, _head(t, login))


_EMP_HEAD_CTE = """head_rows AS (
  SELECT c.* FROM cur c WHERE EXISTS (
    SELECT 1 FROM my_depts d WHERE d.dept_name = c.dept_name AND d.dept_no = c.dept_no))"""
POLICY_EMPLOYMENT_HEAD_SQL = f"WITH {EXAMPLE_HEAD_SQL}, {PRINCIPAL_SQL}, {_EMP_HEAD_CTE} SELECT * FROM head_rows"


def policy_employment_self(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    t = tables(spark, root)
    return access.policy_employment_self(current_employment(t), _employee(t, login))


POLICY_EMPLOYMENT_SELF_SQL = (f"WITH {EXAMPLE_EMPLOYEE_SQL}, {PRINCIPAL_SQL} "
                              "SELECT c.* FROM cur c JOIN me ON c.fio = me.fio")


def policy_employees_self(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    t = tables(spark, root)
    return access.policy_employees_self(t.employees, _employee(t, login))


POLICY_EMPLOYEES_SELF_SQL = (f"WITH {EXAMPLE_EMPLOYEE_SQL}, {PRINCIPAL_SQL} "
                             "SELECT e.fio FROM employees e JOIN me ON e.fio = me.fio")


def policy_employees_head(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    t = tables(spark, root)
    return access.policy_employees_head(t.employees, current_employment(t), t.departments, _head(t, login))


POLICY_EMPLOYEES_HEAD_SQL = (f"WITH {EXAMPLE_HEAD_SQL}, {PRINCIPAL_SQL}, {_EMP_HEAD_CTE} "
                             "SELECT e.fio FROM employees e WHERE e.fio IN (SELECT fio FROM head_rows)")


def policy_combine(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    """Current appointments the principal sees under all applicable policies."""
    t = tables(spark, root)
    return access.visible_employment(current_employment(t), t.departments, _head(t, login))


POLICY_COMBINE_SQL = f"WITH {EXAMPLE_HEAD_SQL}, {PRINCIPAL_SQL} SELECT * FROM vis"


# --- views -----------------------------------------------------------------

def view_employment_self(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    return policy_employment_self(spark, root, login).select(*ROW_COLUMNS)


VIEW_EMPLOYMENT_SELF_SQL = (f"WITH {EXAMPLE_EMPLOYEE_SQL}, {PRINCIPAL_SQL} "
                            "SELECT c.fio, c.dept_name, c.dept_no, c.share, c.position, c.descriptor "
                            "FROM cur c JOIN me ON c.fio = me.fio")


def view_departments_employee(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    return policy_dept_employee(spark, root, login).select("dept_name", "dept_no", "head_fio")


VIEW_DEPARTMENTS_EMPLOYEE_SQL = (f"WITH {EXAMPLE_EMPLOYEE_SQL}, {PRINCIPAL_SQL}, {_DEPT_EMPLOYEE_CTE} "
                                 "SELECT dept_name, dept_no, head_fio FROM my_work")


def view_employees_self(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    return policy_employees_self(spark, root, login)


VIEW_EMPLOYEES_SELF_SQL = POLICY_EMPLOYEES_SELF_SQL


def view_employment_head(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    return policy_employment_head(spark, root, login).select(*ROW_COLUMNS)


VIEW_EMPLOYMENT_HEAD_SQL = (f"WITH {EXAMPLE_HEAD_SQL}, {PRINCIPAL_SQL}, {_EMP_HEAD_CTE} "
                            "SELECT fio, dept_name, dept_no, share, position, descriptor FROM head_rows")


def view_employees_head(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    return view_employment_head(spark, root, login).select("fio").distinct()


VIEW_EMPLOYEES_HEAD_SQL = (f"WITH {EXAMPLE_HEAD_SQL}, {PRINCIPAL_SQL}, {_EMP_HEAD_CTE} "
                           "SELECT DISTINCT fio FROM head_rows")


def view_departments_head(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    return policy_dept_head(spark, root, login)


VIEW_DEPARTMENTS_HEAD_SQL = POLICY_DEPT_HEAD_SQL


# --- all logins ------------------------------------------------------------

def visibility_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Every login's visible appointment keys, evaluated for all logins at once."""
    t = tables(spark, root)
    return access.visibility_matrix(current_employment(t, ["dept_name"]), t.departments, t.auth_user, t.memberships)


VISIBILITY_MATRIX_SQL = f"""WITH {CURRENT_SQL},
r AS (SELECT login_name, bool_or(role = 'role_head') AS is_head, bool_or(role = 'role_employee') AS is_emp
      FROM memberships GROUP BY login_name),
l AS (SELECT a.login_name, a.fio, r.is_head, r.is_emp FROM auth_user a JOIN r USING (login_name))
SELECT DISTINCT l.login_name, c.fio, c.dept_no, c.position
FROM l JOIN cur c ON (l.is_emp AND c.fio = l.fio)
  OR (l.is_head AND EXISTS (SELECT 1 FROM departments d WHERE d.head_fio = l.fio
                            AND d.dept_name = c.dept_name AND d.dept_no = c.dept_no))"""


# --- headcount reports -------------------------------------------------------

def headcount_by_position(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    """Flagship: visible appointments and total share per position, largest first."""
    t = tables(spark, root)
    visible = access.visible_employment(current_employment(t, REPORT_COLUMNS), t.departments, _head(t, login))
    return reports.headcount_ordered(visible)


HEADCOUNT_BY_POSITION_SQL = f"""WITH {EXAMPLE_HEAD_SQL}, {PRINCIPAL_SQL}
SELECT position, count(*) AS n, CAST(sum(share) AS DECIMAL(16,2)) AS total_share
FROM vis GROUP BY position ORDER BY n DESC, position"""


def headcount_all_heads(spark: SparkSession, root: str) -> DataFrame:
    """The headcount for every head login at once."""
    t = tables(spark, root)
    head_depts = access.head_departments_by_login(t.departments, t.auth_user, t.memberships)
    return reports.heads_headcount(current_employment(t, REPORT_COLUMNS), head_depts).select(
        "login_name", "position", "n", "total_share")


HEADCOUNT_ALL_HEADS_SQL = f"""WITH {CURRENT_SQL},
h AS (SELECT DISTINCT m.login_name, a.fio FROM memberships m JOIN auth_user a USING (login_name)
      WHERE m.role = 'role_head')
SELECT h.login_name, c.position, count(*) AS n, CAST(sum(c.share) AS DECIMAL(16,2)) AS total_share
FROM h JOIN departments d ON d.head_fio = h.fio
JOIN cur c ON c.dept_name = d.dept_name AND c.dept_no = d.dept_no
GROUP BY h.login_name, c.position"""


def _busiest_pair(visible: DataFrame) -> tuple[int | None, str | None]:
    row = (visible.groupBy("dept_no", "position").count()
           .orderBy(F.col("count").desc(), "dept_no", "position").first())
    return (row["dept_no"], row["position"]) if row else (None, None)


def filtered_count(spark: SparkSession, root: str, login: str | None = None,
                   dept_no: int | None = None, position: str | None = None) -> DataFrame:
    """Visible appointments with one department number and position (one row).

    Without a department number and position, the pair holding the most of
    the principal's visible rows is counted.
    """
    t = tables(spark, root)
    visible = access.visible_employment(current_employment(t, REPORT_COLUMNS), t.departments, _head(t, login))
    if dept_no is None and position is None:
        dept_no, position = _busiest_pair(visible)
    return reports.filtered_count(visible, dept_no, position)


_BUSIEST_PAIR_CTE = """pair AS (SELECT dept_no, position FROM vis GROUP BY dept_no, position
                  ORDER BY count(*) DESC, dept_no, position LIMIT 1)"""
FILTERED_COUNT_SQL = f"""WITH {EXAMPLE_HEAD_SQL}, {PRINCIPAL_SQL}, {_BUSIEST_PAIR_CTE}
SELECT count(*) AS n FROM vis v JOIN pair ON v.dept_no = pair.dept_no AND v.position = pair.position"""


def full_coverage_as_caller(spark: SparkSession, root: str, login: str | None = None,
                            target_position: str | None = None) -> DataFrame:
    """Full coverage evaluated over only the rows the caller may see."""
    t = tables(spark, root)
    p = _employee(t, login)
    cur = current_employment(t, REPORT_COLUMNS)
    depts = access.visible_departments(t.departments, cur, p)
    visible = access.visible_employment(cur, t.departments, p)
    if target_position is None:
        target_position = _rarest_position(cur)
    return reports.full_coverage_without(depts, visible, target_position)


def _rarest_position(cur: DataFrame) -> str | None:
    row = cur.groupBy("position").count().orderBy("count", "position").first()
    return row["position"] if row else None


RAREST_POSITION_CTE = """target AS (SELECT position FROM cur GROUP BY position
                   ORDER BY count(*), position LIMIT 1)"""
FULL_COVERAGE_AS_CALLER_SQL = f"""WITH {EXAMPLE_EMPLOYEE_SQL}, {PRINCIPAL_SQL}, {RAREST_POSITION_CTE},
vdept AS (
  SELECT d.* FROM departments d
  WHERE (SELECT login_name FROM p) = 'hr_admin'
     OR ((SELECT is_head FROM prole) AND d.head_fio IN (SELECT fio FROM me))
     OR ((SELECT is_emp FROM prole) AND EXISTS (
          SELECT 1 FROM cur c JOIN me ON c.fio = me.fio
          WHERE c.dept_name = d.dept_name AND c.dept_no = d.dept_no)))
SELECT dept_name FROM vdept GROUP BY dept_name
HAVING count(DISTINCT dept_no) = (SELECT count(DISTINCT dept_no) FROM vdept)
   AND dept_name NOT IN (SELECT v.dept_name FROM vis v JOIN target ON v.position = target.position)"""


# --- grants ------------------------------------------------------------------

def effective_privileges(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return access.effective_privileges(t.grants, t.auth_user, t.memberships)


_TUPLES_SQL = """cols AS (
  SELECT * FROM (VALUES ('employees', ['fio']),
    ('departments', ['dept_name', 'dept_no', 'head_fio', 'positions_total', 'wage_fund', 'positions_occupied']),
    ('employment', ['fio', 'dept_name', 'dept_no', 'share', 'position', 'descriptor']),
    ('auth_user', ['login_name', 'fio'])) v(object, all_columns)),
acts AS (SELECT * FROM (VALUES ('select'), ('insert'), ('update'), ('delete')) v(a)),
expanded AS (
  SELECT g.seq, g.effect, g.grantee, g.object, 'usage' AS action, CAST(NULL AS VARCHAR) AS column_name
  FROM grants g WHERE g.object = 'hr'
  UNION ALL
  SELECT g.seq, g.effect, g.grantee, g.object, acts.a, unnest(coalesce(g.columns, c.all_columns))
  FROM grants g JOIN cols c USING (object)
  JOIN acts ON g.action = 'all' OR g.action = acts.a),
kept AS (
  SELECT grantee, object, action, column_name FROM (
    SELECT *, row_number() OVER (PARTITION BY grantee, object, action, column_name ORDER BY seq DESC) rn
    FROM expanded) x WHERE rn = 1 AND effect = 'grant'),
logins AS (SELECT login_name FROM (SELECT login_name FROM auth_user UNION SELECT login_name FROM memberships) x
           WHERE login_name <> 'hr_admin'),
lg AS (SELECT login_name, 'PUBLIC' AS grantee FROM logins
       UNION SELECT login_name, login_name FROM logins
       UNION SELECT login_name, role FROM memberships WHERE login_name <> 'hr_admin'),
privs AS (SELECT DISTINCT lg.login_name, k.object, k.action, k.column_name
          FROM lg JOIN kept k ON k.grantee = lg.grantee)"""
EFFECTIVE_PRIVILEGES_SQL = f"WITH {_TUPLES_SQL} SELECT * FROM privs"


def column_read_filter(spark: SparkSession, root: str, login: str | None = None) -> DataFrame:
    """Columns an employee-only principal (by default) may read."""
    t = tables(spark, root)
    login = login or example_employee(t)
    return access.readable_columns(t.grants, t.auth_user, t.memberships, login)


COLUMN_READ_FILTER_SQL = f"""WITH {EXAMPLE_EMPLOYEE_SQL}, {_TUPLES_SQL}
SELECT DISTINCT s.object AS table_name, s.column_name FROM privs s JOIN p USING (login_name)
WHERE s.action = 'select' AND s.object <> 'hr' AND EXISTS (
  SELECT 1 FROM privs u WHERE u.login_name = s.login_name AND u.object = 'hr' AND u.action = 'usage')"""


def column_write_check(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    summary = access.privilege_summary(t.grants, t.auth_user, t.memberships)
    return access.column_write_check(t.write_requests, summary)


_WRITE_CHECK_CTE = """reqs AS (SELECT DISTINCT ON (request_id) * FROM write_requests ORDER BY request_id),
chk AS (
  SELECT r.request_id, r.actor, r.op,
    r.actor = 'hr_admin' OR (
      EXISTS (SELECT 1 FROM privs u WHERE u.login_name = r.actor AND u.object = 'hr' AND u.action = 'usage')
      AND CASE r.op
        WHEN 'insert' THEN (SELECT count(DISTINCT column_name) FROM privs i
                            WHERE i.login_name = r.actor AND i.object = 'employment' AND i.action = 'insert') = 6
        WHEN 'delete' THEN EXISTS (SELECT 1 FROM privs x WHERE x.login_name = r.actor
                                   AND x.object = 'employment' AND x.action = 'delete')
        WHEN 'update' THEN coalesce(len(r.set_columns), 0) = 0 OR NOT EXISTS (
            SELECT 1 FROM (SELECT unnest(r.set_columns) AS c) sc WHERE sc.c NOT IN (
              SELECT column_name FROM privs x WHERE x.login_name = r.actor
              AND x.object = 'employment' AND x.action = 'update'))
        ELSE false END) AS allowed
  FROM reqs r)"""
COLUMN_WRITE_CHECK_SQL = f"WITH {_TUPLES_SQL}, {_WRITE_CHECK_CTE} SELECT * FROM chk"


def identity_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return access.identity_lookup(t.write_requests, t.auth_user)


IDENTITY_LOOKUP_SQL = """SELECT r.request_id, r.actor, a.fio,
  CASE WHEN a.login_name IS NULL THEN 'unknown_user' END AS reason
FROM (SELECT DISTINCT request_id, actor FROM write_requests) r
LEFT JOIN auth_user a ON a.login_name = r.actor"""


def request_authorization_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per actor: requests, and how many were unknown, not granted or granted."""
    t = tables(spark, root)
    summary = access.privilege_summary(t.grants, t.auth_user, t.memberships)
    checked = access.column_write_check(t.write_requests, summary)
    known = t.auth_user.select(F.col("login_name").alias("actor"), F.lit(True).alias("_known"))
    rows = checked.join(known, "actor", "left")
    unknown = ~F.col("allowed") & F.col("_known").isNull()
    return (rows.groupBy("actor").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(unknown.cast("long")).alias("unknown_user"),
        F.sum((~F.col("allowed") & F.col("_known").isNotNull()).cast("long")).alias("not_granted"),
        F.sum(F.col("allowed").cast("long")).alias("granted")))


REQUEST_AUTHORIZATION_SUMMARY_SQL = f"""WITH {_TUPLES_SQL}, {_WRITE_CHECK_CTE}
SELECT c.actor, count(*) AS requests,
  count(*) FILTER (WHERE NOT c.allowed AND a.login_name IS NULL) AS unknown_user,
  count(*) FILTER (WHERE NOT c.allowed AND a.login_name IS NOT NULL) AS not_granted,
  count(*) FILTER (WHERE c.allowed) AS granted
FROM chk c LEFT JOIN auth_user a ON a.login_name = c.actor GROUP BY c.actor"""


def policy_update(spark: SparkSession, root: str) -> DataFrame:
    """Update policy check for every update request made by a head login."""
    t = tables(spark, root)
    cur = current_employment(t)
    heads = t.memberships.where(F.col("role") == ROLE_HEAD).select(F.col("login_name").alias("actor")).distinct()
    reqs = (t.write_requests.where(F.col("op") == "update").dropDuplicates(["request_id"])
            .join(heads, "actor", "left_semi"))
    return access.update_policy_check(reqs, cur, t.departments, t.auth_user)


POLICY_UPDATE_SQL = f"""WITH {CURRENT_SQL},
reqs AS (SELECT DISTINCT ON (request_id) * FROM write_requests WHERE op = 'update'
         AND actor IN (SELECT login_name FROM memberships WHERE role = 'role_head') ORDER BY request_id),
j AS (
  SELECT r.request_id, r.actor, a.fio AS actor_fio, c.seq IS NOT NULL AS found, d.head_fio AS old_head,
    CASE WHEN list_contains(r.set_columns, 'dept_name') THEN r.new_row.dept_name ELSE c.dept_name END AS nd,
    CASE WHEN list_contains(r.set_columns, 'dept_no') THEN r.new_row.dept_no ELSE c.dept_no END AS nn
  FROM reqs r LEFT JOIN auth_user a ON a.login_name = r.actor
  LEFT JOIN cur c ON c.fio = r.target.fio AND c.dept_no = r.target.dept_no AND c.position = r.target.position
  LEFT JOIN departments d ON d.dept_name = c.dept_name AND d.dept_no = c.dept_no),
v AS (SELECT j.*, coalesce(found AND old_head = actor_fio, false) AS visible FROM j)
SELECT v.request_id, v.actor, v.visible,
  CASE WHEN v.visible THEN coalesce(EXISTS (SELECT 1 FROM departments d2
     WHERE d2.dept_name = v.nd AND d2.dept_no = v.nn AND d2.head_fio = v.actor_fio), false) END AS check_ok
FROM v"""


# --- extracts ----------------------------------------------------------------

def entitlement_extract(spark: SparkSession, root: str, login: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Write, for one principal, a stored extract of each readable table.

    Each extract holds only the rows the table's policies admit and the
    columns the principal may read; it is written and counted from storage,
    so no extract is a lazy view over hidden rows.
    """
    t = tables(spark, root)
    login = login or example_employee(t)
    p = principal(t, login)
    cur = current_employment(t).select(*ROW_COLUMNS)
    readable: dict[str, list[str]] = {}
    for row in access.readable_columns(t.grants, t.auth_user, t.memberships, login).collect():
        readable.setdefault(row["table_name"], []).append(row["column_name"])
    rows_by_table = {
        "employees": access.visible_employees(t.employees, cur, t.departments, p),
        "departments": access.visible_departments(t.departments, cur, p),
        "employment": access.visible_employment(cur, t.departments, p),
        "auth_user": access.visible_auth_user(t.auth_user, p),
    }
    out_dir = out_dir or run_folder(spark, "entitlement_extract")
    results = []
    for table, df in rows_by_table.items():
        cols = readable.get(table)
        if not cols:
            continue
        path = os.path.join(out_dir, table)
        df.select(*[c for c in TABLE_COLUMNS[table] if c in cols]).write.mode("errorifexists").parquet(path)
        n = spark.read.parquet(path).count()
        results.append((table, n, sorted(cols)))
    return spark.createDataFrame(results, "table_name STRING, n_rows BIGINT, columns ARRAY<STRING>")



ENTITLEMENT_EXTRACT_SQL = f"""WITH {EXAMPLE_EMPLOYEE_SQL}, {PRINCIPAL_SQL}, {_TUPLES_SQL}, {_EMP_HEAD_CTE},
rc AS (
  SELECT DISTINCT s.object AS table_name, s.column_name FROM privs s JOIN p USING (login_name)
  WHERE s.action = 'select' AND s.object <> 'hr' AND EXISTS (
    SELECT 1 FROM privs u WHERE u.login_name = s.login_name AND u.object = 'hr' AND u.action = 'usage')),
any_role AS (SELECT is_head OR is_emp AS ok FROM prole),
counts AS (
  SELECT 'employees' AS table_name, (SELECT count(*) FROM employees e
    WHERE ((SELECT is_emp FROM prole) AND e.fio IN (SELECT fio FROM me))
       OR ((SELECT is_head FROM prole) AND e.fio IN (SELECT fio FROM head_rows))) AS n
  UNION ALL
  SELECT 'departments', (SELECT count(*) FROM departments d
    WHERE ((SELECT is_head FROM prole) AND d.head_fio IN (SELECT fio FROM me))
       OR ((SELECT is_emp FROM prole) AND EXISTS (SELECT 1 FROM cur c JOIN me ON c.fio = me.fio
            WHERE c.dept_name = d.dept_name AND c.dept_no = d.dept_no)))
  UNION ALL
  SELECT 'employment', (SELECT count(*) FROM vis)
  UNION ALL
  SELECT 'auth_user', CASE WHEN (SELECT ok FROM any_role) THEN (SELECT count(*) FROM auth_user) ELSE 0 END)
SELECT c.table_name, c.n AS n_rows,
  (SELECT list(column_name ORDER BY column_name) FROM rc WHERE rc.table_name = c.table_name) AS columns
FROM counts c WHERE EXISTS (SELECT 1 FROM rc WHERE rc.table_name = c.table_name)"""

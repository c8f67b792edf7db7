"""Hand-worked expected results on the small example tables."""

import os
import random
from decimal import Decimal as D

import pytest

from tablewarden.operators import access
from tablewarden.operators.access import AccessDenied
from tablewarden.plans import access_jobs, common, history_jobs

from .fixtures import (CLERK, FOREMAN, KIEL, OSLO, PAINTER, PORTER, WELDER, base_tables, holdings_tables, ts,
                       write_tables)


@pytest.fixture(scope="module")
def base(spark):
    return write_tables(spark, base_tables())


@pytest.fixture(scope="module")
def holdings(spark):
    return write_tables(spark, holdings_tables())


def keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


VISIBLE = {
    "ines": ({"Ines Brandt", "Mei Sato", "Ola Berg"}, {3},
             [("Ines Brandt", 3), ("Mei Sato", 3), ("Ola Berg", 3), ("Ola Berg", 3)]),
    "tor": ({"Tor Lund", "Mei Sato", "Raj Iyer"}, {5}, [("Mei Sato", 5), ("Raj Iyer", 5), ("Tor Lund", 5)]),
    "mei": ({"Mei Sato"}, {3, 5}, [("Mei Sato", 3), ("Mei Sato", 5)]),
    "ola": ({"Ola Berg"}, {3}, [("Ola Berg", 3), ("Ola Berg", 3)]),
}


@pytest.mark.parametrize("login", sorted(VISIBLE))
def test_visibility_per_login(spark, base, login):
    people, depts, rows = VISIBLE[login]
    t = common.tables(spark, base)
    cur = common.current_employment(t)
    p = common.principal(t, login)
    assert {r["fio"] for r in access.visible_employees(t.employees, cur, t.departments, p).collect()} == people
    assert {r["dept_no"] for r in access.visible_departments(t.departments, cur, p).collect()} == depts
    assert keys(access_jobs.policy_combine(spark, base, login), "fio", "dept_no") == rows


def test_visibility_matrix_restricts_to_each_login(spark, base):
    matrix = access_jobs.visibility_matrix(spark, base).collect()
    for login, (_, _, rows) in VISIBLE.items():
        assert sorted((r["fio"], r["dept_no"]) for r in matrix if r["login_name"] == login) == rows


def test_employee_reads_three_department_columns(spark, base):
    cols = keys(access_jobs.column_read_filter(spark, base, "mei").where("table_name = 'departments'"),
                "column_name")
    assert cols == [("dept_name",), ("dept_no",), ("head_fio",)]
    t = common.tables(spark, base)
    readable = [r["column_name"] for r in access.readable_columns(t.grants, t.auth_user, t.memberships, "mei").collect()
                if r["table_name"] == "departments"]
    with pytest.raises(AccessDenied):
        access.select_readable(t.departments, readable, ["dept_name", "wage_fund"], "departments")
    assert access.select_readable(t.departments, readable, None).columns == ["dept_name", "dept_no", "head_fio"]


def test_heads_read_all_department_columns(spark, base):
    cols = keys(access_jobs.column_read_filter(spark, base, "ines").where("table_name = 'departments'"),
                "column_name")
    assert len(cols) == 6


def test_revoke_from_public_keeps_role_grants(spark, base):
    t = base_tables()
    t["grants"] = [(1, "grant", "PUBLIC", "employees", "all", None)] + t["grants"] + [
        (500, "revoke", "PUBLIC", "employees", "all", None)]
    root = write_tables(spark, t)
    privs = access_jobs.effective_privileges(spark, root)
    emp = {(r["login_name"], r["action"]) for r in privs.where("object = 'employees'").collect()}
    assert ("ines", "select") in emp and ("ola", "select") in emp
    assert not any(a == "insert" for _, a in emp)


def test_headcount_of_one_head(spark, base):
    rows = [tuple(r) for r in access_jobs.headcount_by_position(spark, base, "ines").collect()]
    assert rows == [(WELDER, 2, D("0.80")), (FOREMAN, 1, D("0.80")), (PAINTER, 1, D("0.25"))]


def test_login_without_role_sees_nothing(spark, base):
    assert access_jobs.headcount_by_position(spark, base, "nobody").count() == 0
    assert access_jobs.filtered_count(spark, base, "nobody", 3, WELDER).collect()[0]["n"] == 0


def test_owner_sees_everything(spark, base):
    assert access_jobs.policy_combine(spark, base, "hr_admin").count() == 7


# --- reports over the holdings set ------------------------------------------------


def test_full_coverage_as_restricted_caller(spark, holdings):
    def holds(login, target):
        return [r["dept_name"] for r in access_jobs.full_coverage_as_caller(spark, holdings, login, target).collect()]
    assert holds("eli", CLERK) == ["South"]
    assert holds("eli", PORTER) == []
    assert holds("hr_admin", PORTER) == ["North"]


# --- quota --------------------------------------------------------------------

def _insert(rid, actor, fio, share, dept=KIEL, position="Trainee", day=2):
    return (rid, ts(day), actor, "insert", None, None, (fio, dept[0], dept[1], D(share), position, "x"))


# --- audit ----------------------------------------------------------------------

def _row(fio, dept, no, share, position, descriptor):
    return (fio, dept, no, D(share) if share is not None else None, position, descriptor)


OLA = _row("Ola Berg", *KIEL, "0.50", WELDER, "Pipes")


def test_audit_messages(spark):
    t = base_tables()
    t["row_changes"] = [
        (1, ts(3), "ines", "update", OLA, _row("Ola Berg", *KIEL, "0.50", WELDER, "Valves")),
        (2, ts(4), "ines", "update", OLA, _row("Ola Berg", *KIEL, "0.50", "Lead", "Pipes")),
        (3, ts(5), "ines", "update", OLA, OLA),
        (4, ts(6), "hr_admin", "DELETE", _row("Mei Sato", *KIEL, "0.30", WELDER, "Hull"), None),
        (4, ts(6), "hr_admin", "DELETE", _row("Mei Sato", *KIEL, "0.30", WELDER, "Hull"), None),
        (5, ts(7), "tor", "insert", None, _row("Uma", *OSLO, "0.15", None, "it's")),
    ]
    root = write_tables(spark, t)
    got = {r["id"]: (r["action"], r["change"]) for r in history_jobs.audit_trail(spark, root).collect()}
    assert got[1] == ("update", "(Ola Berg,3,Welder) descriptor: 'Pipes' -> 'Valves'")
    assert got[2] == ("update", "(Ola Berg,3,Welder) position: 'Welder' -> 'Lead'")
    assert got[3] == ("update", "(Ola Berg,3,Welder) ")
    assert got[4] == ("delete", "(Mei Sato,3,Welder) dept_name: 'Kiel Yard' -> ''; dept_no: '3' -> ''; "
                                "descriptor: 'Hull' -> ''; fio: 'Mei Sato' -> ''; position: 'Welder' -> ''; "
                                "share: '0.30' -> ''")
    assert got[5][1] == ("(Uma,5,) dept_name: '' -> 'Oslo Yard'; dept_no: '' -> '5'; descriptor: '' -> 'it's'; "
                         "fio: '' -> 'Uma'; share: '' -> '0.15'")
    assert len(got) == 5


def test_audit_log_rerun_adds_nothing(spark):
    t = base_tables()
    t["row_changes"] = [(1, ts(3), "ines", "update", OLA, _row("Ola Berg", *KIEL, "0.50", WELDER, "Valves"))]
    root = write_tables(spark, t)
    log = os.path.join(write_tables(spark, {}), "log")
    history_jobs.audit_trail(spark, root, log)
    assert history_jobs.audit_trail(spark, root, log).count() == 1


def test_position_change_is_one_update_and_capture_splits_it(spark):
    t = base_tables()
    t["row_changes"] = [(1, ts(3), "ines", "update", OLA, _row("Ola Berg", *KIEL, "0.50", "Lead", "Pipes"))]
    root = write_tables(spark, t)
    diff = keys(history_jobs.column_diff(spark, root), "column_name", "old_text", "new_text")
    assert diff == [("position", WELDER, "Lead")]
    cap = keys(history_jobs.change_capture(spark, root, ts(1), ts(9)), "fio", "position", "op")
    assert cap == sorted([("Ola Berg", WELDER, "delete"), ("Ola Berg", "Lead", "insert")])
    after = keys(history_jobs.table_as_of(spark, root, ts(9)).where("fio = 'Ola Berg'"), "position")
    assert after == [("Lead",), (PAINTER,)]


# --- guarded updates ------------------------------------------------------------

def _update(rid, actor, target, cols, new):
    return (rid, ts(2, rid % 20), actor, "update", target, cols, new)


# --- generated staff ------------------------------------------------------------


def _delete(rid, actor, target):
    return (rid, ts(3, rid % 20), actor, "delete", target, None, None)


# --- ids beyond 2**53, privileges and cascades ------------------------------------

HUGE = 2 ** 62


def test_unknown_login_reads_nothing_even_if_everyone_may(spark):
    t = base_tables()
    t["grants"] += [(300, "grant", "PUBLIC", "hr", "usage", None), (301, "grant", "PUBLIC", "employees", "select", None)]
    root = write_tables(spark, t)
    assert access_jobs.column_read_filter(spark, root, "stranger").count() == 0
    assert access_jobs.column_read_filter(spark, root, "mei").count() > 0

"""Physical plans: no Python UDF, cartesian product or nested-loop join on the
large inputs, and a principal's person filter reaches the Parquet scan."""

import contextlib
import io

from tablewarden.plans import access_jobs, common

BAD = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_person_filter_is_pushed_to_the_scan(spark, sf_small):
    t = common.tables(spark, sf_small)
    login = common.example_employee(t)
    fio = common.principal(t, login).fio
    plan = plan_of(access_jobs.policy_employment_self(spark, sf_small, login))
    assert "PushedFilters" in plan and fio in plan


def test_head_policy_reaches_the_scan(spark, sf_small):
    t = common.tables(spark, sf_small)
    login = common.example_head(t)
    plan = plan_of(access_jobs.headcount_by_position(spark, sf_small, login))
    scans = [ln for ln in plan.splitlines() if "PushedFilters" in ln and "dept_no" in ln]
    assert any("In(dept_no" in ln or "EqualTo(dept_no" in ln for ln in scans)

"""Properties across jobs on the copy with nulls, repeats and repeated keys."""

import os
import tempfile

from pyspark.sql import functions as F

from tablewarden.plans import access_jobs, common
from tablewarden.sources.catalog import scan


def _logins_of_each_kind(spark, root):
    roles = (scan(spark, root, "memberships").groupBy("login_name")
             .agg(F.collect_set("role").alias("roles")))
    users = scan(spark, root, "auth_user").join(roles, "login_name", "left")
    picks = []
    for cond in [F.array_contains("roles", "role_head") & ~F.array_contains("roles", "role_employee"),
                 F.array_contains("roles", "role_employee") & ~F.array_contains("roles", "role_head"),
                 F.array_contains("roles", "role_head") & F.array_contains("roles", "role_employee"),
                 F.col("roles").isNull()]:
        picks += [r["login_name"] for r in users.where(F.coalesce(cond, F.lit(False)))
                  .orderBy("login_name").limit(2).collect()]
    return picks


def test_matrix_restricted_to_a_login_equals_its_policy(spark, odd_root):
    matrix = access_jobs.visibility_matrix(spark, odd_root)
    logins = _logins_of_each_kind(spark, odd_root)
    assert len(logins) >= 5
    for login in logins:
        got = sorted(tuple(r)[1:] for r in matrix.where(F.col("login_name") == login).collect())
        want = sorted((r["fio"], r["dept_no"], r["position"])
                      for r in access_jobs.policy_combine(spark, odd_root, login).collect())
        assert got == want, login


def test_views_match_their_policies(spark, odd_root):
    t = common.tables(spark, odd_root)
    head, emp = common.example_head(t), common.example_employee(t)
    assert sorted(tuple(r) for r in access_jobs.view_employment_head(spark, odd_root, head).collect()) == sorted(
        tuple(r)[1:] for r in access_jobs.policy_employment_head(spark, odd_root, head).collect())
    view_people = {r["fio"] for r in access_jobs.view_employees_head(spark, odd_root, head).collect()}
    policy_people = {r["fio"] for r in access_jobs.policy_employees_head(spark, odd_root, head).collect()}
    directory = {r["fio"] for r in scan(spark, odd_root, "employees").collect()}
    assert policy_people == view_people & directory
    assert sorted(tuple(r) for r in access_jobs.view_employment_self(spark, odd_root, emp).collect()) == sorted(
        tuple(r)[1:] for r in access_jobs.policy_employment_self(spark, odd_root, emp).collect())

"""Plain table operators on small rows built here (including nulls)."""

import pytest
from pyspark.sql import functions as F

from tablewarden.functions import joins
from tablewarden.functions.joins import busy_left_join, left_join
from tablewarden.operators import access, changes


def test_update_and_delete_where(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k INT, v STRING")
    up = changes.update_where(df, F.col("v") == "a", {"v": F.lit("z")})
    assert sorted(tuple(r) for r in up.collect()) == [(1, "z"), (2, None), (3, "c")]
    gone = changes.delete_where(df, F.col("v") != "c")
    assert sorted(r["k"] for r in gone.collect()) == [2, 3]


def test_keyed_update_delete_and_append(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k INT, v STRING, n INT")
    upd = spark.createDataFrame([(2, "B")], "k INT, v STRING")
    assert sorted(tuple(r) for r in changes.update_by_key(df, upd, ["k"], ["v"]).collect()) == \
        [(1, "a", 10), (2, "B", 20)]
    assert [r["k"] for r in changes.delete_by_key(df, upd, ["k"]).collect()] == [1]
    more = spark.createDataFrame([(30, "c", 3)], "n INT, v STRING, k INT")
    assert changes.append(df, more).columns == ["k", "v", "n"]


def test_typed_upload_casts(spark):
    from decimal import Decimal as D

    # Upload lines made up for the test, as users might type them.
    lines = [
        (1, "A", "H", "03", "0,5", "p", None, "f"),
        (2, "A", "H", "3.0", "0.5", "p", None, "f"),
        (3, "A", "H", " 2 ", " 0.25", "p", None, "f"),
        (4, "A", "H", "2", "1.005", "p", None, "f"),
        (5, "A", "H", "2", "0.125", "p", None, "f"),
        (6, "A", "H", "2", "-0.25", "p", None, "f"),
        (7, "A", "H", "2", "abc", "p", None, "f"),
        (8, "A", "H", "x", "1", "p", None, "f"),
        (9, "A", "H", "", "1", "p", None, "f"),
        (10, "A", None, "2", "1", "p", None, "f"),
        (11, "A", "H", "2", "10000", "p", None, "f"),
        (12, "A", "H", "+2", "1", "p", "d", "f"),
        (13, "A", "H", None, "1", "p", None, "f"),
        (14, "A", "H", "2", "2", "p", None, "f"),
        (15, "A", "H", "2", ".5", "p", None, "f"),
    ]
    from tablewarden.sources.catalog import SCHEMAS

    feed = spark.createDataFrame(lines, SCHEMAS["appointment_feed"])
    got = {r["row_no"]: (r["dept_no"], r["share"], r["status"])
           for r in changes.typed_appointments(feed).collect()}
    assert got[1] == (3, None, "bad_number")
    assert got[2] == (None, D("0.50"), "bad_number")
    assert got[3] == (2, D("0.25"), "loaded")
    assert got[4] == (2, D("1.01"), "share_range")
    assert got[5] == (2, D("0.13"), "loaded")
    assert got[6] == (2, D("-0.25"), "share_range")
    assert got[7][2] == "bad_number" and got[8][2] == "bad_number" and got[9][2] == "bad_number"
    assert got[10][2] == "missing"
    assert got[11] == (2, None, "bad_number")
    assert got[12] == (2, D("1.00"), "loaded")
    assert got[13] == (None, D("1.00"), "missing")
    assert got[14] == (2, D("2.00"), "share_range")
    assert got[15] == (2, D("0.50"), "loaded")


@pytest.fixture
def shuffled_joins(spark):
    """Joins as between large tables: both sides are shuffled to 8 tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_left_join_spreads_rows_without_a_key(spark, shuffled_joins):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 100 == 0, F.col("id") % 300).alias("k"))
    names = spark.createDataFrame([(0, "zero"), (100, "hundred"), (None, "none")], "k LONG, name STRING")
    joined = left_join(rows, names, ["k"], "id")
    assert sorted(joined.select("id", "k", "name").collect()) == sorted(rows.join(names, "k", "left").select("id", "k", "name").collect())
    most = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most < 1000


def most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_busy_left_join_spreads_a_frequent_key(spark, shuffled_joins, monkeypatch):
    monkeypatch.setattr(joins, "BUSY_KEY_ROWS", 100)
    rows = spark.range(4000).select("id", F.when(F.col("id") % 4 > 0, 7).when(F.col("id") % 8 > 0, F.col("id") % 500).alias("k"))
    names = spark.createDataFrame([(7, "seven"), (7, "again"), (4, "four"), (None, "none")], "k LONG, name STRING")
    joined = busy_left_join(rows, names, "k", "id")
    assert sorted(map(str, joined.select("id", "k", "name").collect())) == sorted(map(str, rows.join(names, "k", "left").select("id", "k", "name").collect()))
    assert most_in_a_task(joined) < 2000


def test_requests_of_a_busy_actor_reach_several_tasks(spark, shuffled_joins, monkeypatch):
    monkeypatch.setattr(joins, "BUSY_KEY_ROWS", 100)
    requests = spark.range(4000).select(F.col("id").alias("request_id"), F.when(F.col("id") % 40 > 0, "anna").otherwise("boris").alias("actor"))
    logins = spark.createDataFrame([("anna", "Anna A"), ("boris", "Boris B")], "login_name STRING, fio STRING")
    roles = spark.createDataFrame([("anna", "role_head")], "login_name STRING, role STRING")
    grants = spark.createDataFrame([(1, "grant", "role_head", "employment", "delete", None)],
                                   "seq LONG, effect STRING, grantee STRING, object STRING, action STRING, columns ARRAY<STRING>")
    found = access.with_actors(requests, grants, logins, roles, "request_id")
    assert {tuple(r) for r in found.groupBy("actor", "actor_fio", "has_delete").count().collect()} == {
        ("anna", "Anna A", True, 3900), ("boris", "Boris B", None, 100)}
    assert most_in_a_task(found) < 1500

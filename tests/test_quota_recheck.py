"""Quota checks of touched people alone, with totals carried from period to period."""

import datetime as dt
import os

from tablewarden.operators import quality
from tablewarden.plans import history_jobs, quality_jobs
from tablewarden.plans.common import change_period, tables
from tablewarden.plans.hr import HEAD_SHARE_LIMIT, STAFF_SHARE_LIMIT


def _people(df):
    return {r["fio"]: r["total_share"] for r in df.collect()}


def test_carried_totals_find_what_the_full_check_finds(spark, sf_small, tmp_path):
    t = tables(spark, sf_small)
    middle, end = change_period(t)
    start = middle - (end - middle) - dt.timedelta(days=1)
    first, second = (os.path.join(tmp_path, name) for name in ("first", "second"))

    def full(at):
        return _people(quality.quota_violations(history_jobs.table_as_of(spark, sf_small, at), t.departments,
                                                HEAD_SHARE_LIMIT, STAFF_SHARE_LIMIT))

    known = full(start)
    for since, until, old, new in [(start, middle, None, first), (middle, end, first, second)]:
        found = _people(quality_jobs.quota_recheck(spark, sf_small, since, until, old, new))
        touched = _people(quality.share_moves(history_jobs.change_capture(spark, sf_small, since, until)))
        assert found and set(found) <= set(touched)
        known = {fio: total for fio, total in known.items() if fio not in touched} | found
        assert known == full(until)
    totals = _people(quality.share_totals(history_jobs.table_as_of(spark, sf_small, end)))
    assert {fio: total for fio, total in _people(spark.read.parquet(second)).items() if total} == totals


def test_moves_between_people_and_changes_that_even_out(spark):
    # Made-up changes: a post moves from Ada to Ben, Cleo swaps one half post for another, Dov's note changes.
    row = "STRUCT<fio: STRING, share: DECIMAL(6,2), descriptor: STRING>"
    changes = spark.sql(f"""SELECT CAST(b AS {row}) AS before, CAST(a AS {row}) AS after FROM VALUES
        (struct('Ada', 0.5, 'x'), struct('Ben', 0.5, 'x')), (struct('Cleo', 0.5, 'x'), null),
        (null, struct('Cleo', 0.5, 'y')), (struct('Dov', 1.0, 'x'), struct('Dov', 1.0, 'y')) AS v(b, a)""")
    assert {fio: float(moved) for fio, moved in _people(quality.share_moves(changes)).items()} == {"Ada": -0.5, "Ben": 0.5, "Cleo": 0.0}

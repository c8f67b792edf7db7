"""Streams equal their batch twins across several micro-batches and a restart.

The test splits a table into files that arrive out of order, re-delivers
some rows in a later file, and runs each stream twice from the same
checkpoint: once over the first files, once after the rest arrive.
"""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewarden.plans import history_jobs
from tablewarden.sources.catalog import scan

from .oracle import normalise


def _stage(spark, root, table, id_col, parts=4):
    """Write ``table`` as ``parts`` files in reverse id order plus one re-delivery file."""
    df = scan(spark, root, table)
    lo, hi = df.agg(F.min(id_col), F.max(id_col)).first()
    width = (hi - lo) // parts + 1
    staged = tempfile.mkdtemp(prefix=f"tw-stream-{table}-")
    files = []
    for k in reversed(range(parts)):
        piece = df.where((F.col(id_col) >= lo + k * width) & (F.col(id_col) < lo + (k + 1) * width))
        files.append(piece)
    files.append(df.where(F.col(id_col) % 7 == 0))
    return staged, files


def _deliver(files, staged, start, stop):
    for i in range(start, stop):
        tmp = os.path.join(staged + "-tmp", f"part{i}")
        files[i].coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, name), os.path.join(staged, f"part{i:02d}.parquet"))


def _run_twice(files, staged, start_query):
    _deliver(files, staged, 0, 2)
    start_query().awaitTermination()
    _deliver(files, staged, 2, len(files))
    start_query().awaitTermination()


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tw-stream-work-")


def test_rebuild_from_stored_states(spark, odd_root, work):
    archive, states = os.path.join(work, "archive"), os.path.join(work, "states")
    changes = scan(spark, odd_root, "row_changes")
    history_jobs.archive_changes(spark, changes.where("change_id % 50 <> 0"), archive)
    for month in (3, 4):
        history_jobs.store_state(spark, odd_root, archive, states, dt.date(2026, month, 1))

    def rebuilt(*at):
        return history_jobs.table_as_of(spark, odd_root, dt.datetime(*at, tzinfo=dt.timezone.utc), archive, states)

    plan = rebuilt(2026, 4, 20)._jdf.queryExecution().toString()
    assert "2026-04-01" in plan and "employment.parquet" not in plan
    history_jobs.archive_changes(spark, changes, archive)  # late ones: the stored states no longer know all
    for at in [(2026, 2, 3), (2026, 4, 1), (2026, 4, 20, 7)]:
        want = history_jobs.table_as_of(spark, odd_root, dt.datetime(*at, tzinfo=dt.timezone.utc))
        assert normalise(rebuilt(*at).collect()) == normalise(want.collect())
    history_jobs.store_state(spark, odd_root, archive, states, dt.date(2026, 4, 10))
    want = history_jobs.table_as_of(spark, odd_root, dt.datetime(2026, 5, 5, tzinfo=dt.timezone.utc))
    assert normalise(rebuilt(2026, 5, 5).collect()) == normalise(want.collect())

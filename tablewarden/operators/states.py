"""Stored states of a table that changes are merged into, so that a rebuild reads few changes.

A state has one row per key: the key columns and ``last``, what the latest
change left there (``present`` and ``image``, or a deletion) and when.  Rows of
the snapshot count as older than every change.  Merging keeps the later of two
entries, so late and repeated changes do no harm.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import audit

INDEX = "index"


def snapshot_state(snapshot: DataFrame, key: Sequence[str], fields: Sequence[str], id_col: str = "seq") -> DataFrame:
    """The state before any change; rows keep their id until a change touches them."""
    return snapshot.select(*key, F.struct(F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("long").alias("change_id"),
                                          F.lit(True).alias("present"), F.struct(*fields).alias("image"), F.col(id_col).cast("long").alias("id")).alias("last"))


def changed_state(changes: DataFrame, key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """What the latest of ``changes`` to each key left there."""
    entry = F.struct("ts", "change_id", "present", "image", F.lit(None).cast("long").alias("id"))
    return audit._touches(changes, key, fields).groupBy(*key).agg(F.max(entry).alias("last"))


def merge_states(states: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """One state from several: the latest entry of each key."""
    merged = states[0]
    for state in states[1:]:
        merged = merged.unionByName(state)
    return merged.groupBy(*key).agg(F.max("last").alias("last")) if len(states) > 1 else merged


def state_rows(state: DataFrame, fields: Sequence[str], id_col: str = "seq") -> DataFrame:
    """The rows that stand in a state."""
    return state.where("last.present").select(F.col("last.id").alias(id_col), *[F.col(f"last.image.{f}").alias(f) for f in fields])


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def _nearest(spark: SparkSession, archive: DataFrame, states: str, as_of: dt.datetime) -> dt.date | None:
    """The latest day before ``as_of`` whose stored state knows every change archived for the days before it.

    An archive only grows, so the number of changes tells whether late ones
    came since.  Counting whole days reads no column of the archive.
    """
    index = audit.read_if_exists(spark, os.path.join(states, INDEX))
    stored = [] if index is None else sorted({(r["day"], r["changes"]) for r in index.collect()}, reverse=True)
    for day, known in stored:
        if _midnight(day) <= as_of and archive.where(F.col("change_date") < F.lit(day)).count() == known:
            return day
    return None


def state_as_of(snapshot: DataFrame, archive: DataFrame, states: str, as_of: dt.datetime, key: Sequence[str],
                fields: Sequence[str]) -> DataFrame:
    """The state just before or at ``as_of``, from the nearest stored one and the changes archived since its day.

    ``archive`` has each change once, with its UTC day in ``change_date``.
    """
    spark = snapshot.sparkSession
    day = _nearest(spark, archive, states, as_of)
    due = archive.where((F.col("ts") <= F.lit(as_of)) & (F.col("change_date") <= F.lit(as_of.astimezone(dt.timezone.utc).date())))
    if day is None:
        return merge_states([snapshot_state(snapshot, key, fields), changed_state(due, key, fields)], key)
    stored = spark.read.parquet(os.path.join(states, f"{day:%Y-%m-%d}"))
    return merge_states([stored, changed_state(due.where(F.col("change_date") >= F.lit(day)), key, fields)], key)


def store_state(snapshot: DataFrame, archive: DataFrame, states: str, day: dt.date, key: Sequence[str], fields: Sequence[str]) -> None:
    """Store the state at the beginning of ``day`` (UTC) for later rebuilds; it is listed once it is complete."""
    spark = snapshot.sparkSession
    changes = archive.where(F.col("change_date") < F.lit(day)).count()
    state = state_as_of(snapshot, archive, states, _midnight(day) - dt.timedelta(microseconds=1), key, fields)
    state.write.mode("errorifexists").parquet(os.path.join(states, f"{day:%Y-%m-%d}"))
    spark.createDataFrame([(day, changes)], "day DATE, changes LONG").coalesce(1).write.mode("append").parquet(os.path.join(states, INDEX))

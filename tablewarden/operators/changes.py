"""Batch changes: typed loads, idempotent inserts, cascades and versioned writes.

Parquet tables have no UPDATE, DELETE or constraints, so every change is a
function from the old table (and a batch) to a new table plus a report.
A batch that must be all or nothing writes every new table under one fresh
version folder and publishes the version with a marker written last;
readers only take versions that carry the marker.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import checkpoint_root
from ..functions.joins import anti_join, semi_join
from ..functions.text import any_null
from .links import linked_groups

COMMIT_MARKER = "_BATCH_COMMITTED"


# ---------------------------------------------------------------------------
# Versioned, all-or-nothing writes
# ---------------------------------------------------------------------------

def write_version(spark: SparkSession, version_dir: str, tables: Mapping[str, DataFrame]) -> str:
    """Write every table under ``version_dir``, then the commit marker.

    A failure before the marker leaves an unpublished folder that readers
    ignore; nothing already published is touched.
    """
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(version_dir, name))
    spark.createDataFrame([(len(tables),)], "tables INT").coalesce(1).write.mode("errorifexists") \
        .json(os.path.join(version_dir, COMMIT_MARKER))
    return version_dir


# ---------------------------------------------------------------------------
# Typed load of text uploads
# ---------------------------------------------------------------------------

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DEC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _strip(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_int(col: Column) -> Column:
    """Optional sign and decimal digits with surrounding white space; else null."""
    return F.when(col.rlike(_INT_TEXT), _strip(col).try_cast("int"))


def parse_decimal(col: Column, scale: int = 2, limit: int = 10000) -> Column:
    """Sign, digits and at most one point; rounded half away from zero to ``scale``.

    Magnitudes of ``limit`` or more (after rounding) fail, as does any other
    text; failures are null.
    """
    # The digit after the last kept one decides the rounding; later digits are
    # cut from the text, as a cast would round by them first.
    wide = F.regexp_replace(_strip(col), rf"(\.[0-9]{{{scale + 1}}})[0-9]*$", "$1").try_cast(f"decimal(38,{scale + 1})")
    rounded = F.round(wide, scale)
    ok = col.rlike(_DEC_TEXT) & (F.abs(rounded) < F.lit(limit))
    return F.when(ok, rounded.cast(f"decimal(6,{scale})"))


def typed_appointments(feed: DataFrame) -> DataFrame:
    """Each upload line cast to the appointment schema with its load status.

    Status is the first that applies: ``bad_number`` (a present number did
    not parse), ``missing`` (a required value is null), ``share_range``
    (not 0 < share <= 1), else ``loaded``.
    """
    dept_no = parse_int(F.col("dept_no"))
    share = parse_decimal(F.col("share"))
    typed = feed.select("row_no", "source_file", "fio", "dept_name", dept_no.alias("dept_no_t"),
                        share.alias("share_t"), "position", "descriptor",
                        (F.col("dept_no").isNotNull() & dept_no.isNull()).alias("_bad_dept"),
                        (F.col("share").isNotNull() & share.isNull()).alias("_bad_share"))
    missing = any_null(["fio", "dept_name", "dept_no_t", "share_t", "position"])
    in_range = (F.col("share_t") > 0) & (F.col("share_t") <= 1)
    status = (F.when(F.col("_bad_dept") | F.col("_bad_share"), F.lit("bad_number"))
              .when(missing, F.lit("missing"))
              .when(~in_range, F.lit("share_range"))
              .otherwise(F.lit("loaded")))
    return typed.select("row_no", "source_file", "fio", "dept_name", F.col("dept_no_t").alias("dept_no"),
                        F.col("share_t").alias("share"), "position", "descriptor", status.alias("status"))


# ---------------------------------------------------------------------------
# Idempotent inserts
# ---------------------------------------------------------------------------

def merge_first_wins(current: DataFrame, batch: DataFrame, key: Sequence[str], order_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``batch`` to insert and the rows skipped, on one key.

    A batch row is skipped when its key is already present; among the rest
    the row with the lowest ``order_col`` per key wins.  Applying the result
    and running again adds nothing.
    """
    fresh = anti_join(batch, current.select(*key).distinct(), list(key))
    winners = fresh.groupBy(*key).agg(F.min(order_col).alias(order_col))
    inserted = semi_join(fresh, winners, list(key) + [order_col])
    skipped = anti_join(batch, inserted.select(order_col), [order_col])
    return inserted, skipped


def _first_wins_by_group(pending: DataFrame, keys: Sequence[Sequence[str]], order_col: str) -> DataFrame:
    """Rows that share no key with an earlier accepted row, decided one after the other within each linked group."""
    keys = [list(k) for k in keys]
    links = None
    for k in keys:
        filled = pending.where(~any_null(k))
        pairs = filled.join(filled.groupBy(*k).agg(F.min(order_col).alias("b")), k).select(F.col(order_col).alias("a"), "b")
        links = pairs if links is None else links.unionByName(pairs)
    groups = linked_groups(links).withColumnRenamed("member", order_col)
    grouped = pending.join(groups, order_col, "left").withColumn("leader", F.coalesce("leader", order_col))

    def walk(batches):
        leader, taken = None, []
        for batch in batches:
            columns = {c: batch.column(c).to_pylist() for k in keys for c in k}
            kept = []
            for i, group in enumerate(batch.column("leader").to_pylist()):
                if group != leader:
                    leader, taken = group, [set() for _ in keys]
                values = [tuple(columns[c][i] for c in k) for k in keys]
                known = [v for v in zip(taken, values) if None not in v[1]]
                kept.append(not any(v in seen for seen, v in known))
                if kept[-1]:
                    for seen, v in known:
                        seen.add(v)
            yield batch.filter(pa.array(kept, type=pa.bool_()))

    return (grouped.repartition(F.xxhash64("leader")).sortWithinPartitions("leader", order_col)
            .mapInArrow(walk, grouped.schema).select(*pending.columns))


def insert_if_absent_any(target: DataFrame, batch: DataFrame, keys: Sequence[Sequence[str]],
                         order_col: str) -> DataFrame:
    """Batch rows that collide with no target row and no earlier accepted row on any key.

    Rows colliding with the target on some key are dropped first.  The
    in-batch conflicts are then resolved in rounds: a row that comes first
    on every one of its keys among the rows still pending is accepted, the
    pending rows sharing a key with an accepted row are rejected, and the
    rest wait for the next round.  A row rejected on one key therefore never
    blocks a later row on another key.  A key that very many rows ask for is
    settled in the first rounds.  Once a round settles less than half of the
    rows, long chains of conflicts are left; each group of linked rows is then
    walked through in order, all groups in parallel.
    """
    checkpoint_root(batch.sparkSession)
    pending = batch
    for k in keys:
        present = target.select(*k).where(~any_null(k)).distinct()
        pending = pending.join(present, list(k), "left_anti").select(*batch.columns)
    pending = pending.checkpoint()
    accepted, waiting = pending.limit(0), pending.count()
    while waiting:
        firsts, first_all = pending, F.lit(True)
        for i, k in enumerate(keys):
            mins = pending.where(~any_null(k)).groupBy(*k).agg(F.min(order_col).alias(f"_m{i}"))
            firsts = firsts.join(mins, list(k), "left")
            first_all = first_all & F.coalesce(F.col(f"_m{i}") == F.col(order_col), F.lit(True))
        now = firsts.where(first_all).select(*batch.columns).checkpoint()
        accepted = accepted.unionByName(now)
        rest = anti_join(pending, now.select(order_col), [order_col])
        for k in keys:
            taken = now.select(*k).where(~any_null(k)).distinct()
            rest = rest.join(taken, list(k), "left_anti").select(*batch.columns)
        pending = rest.checkpoint()
        before, waiting = waiting, pending.count()
        if 2 * waiting > before:
            return accepted.unionByName(_first_wins_by_group(pending, keys, order_col))
    return accepted


# ---------------------------------------------------------------------------
# Cascades
# ---------------------------------------------------------------------------

def cascade_delete(people: DataFrame, logins: DataFrame, removed: DataFrame, blocked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete people and, with them, their logins; referenced people are blocked.

    Returns (report, new people, new logins); the report has one row per
    distinct removed key with outcome 'absent', 'blocked' or 'deleted' and
    the number of logins removed.
    """
    keys = removed.where(F.col("fio").isNotNull()).select("fio").distinct()
    exists = people.select("fio").distinct().withColumn("_exists", F.lit(True))
    blocks = blocked.select("fio").distinct().withColumn("_blocked", F.lit(True))
    login_counts = logins.groupBy("fio").agg(F.count(F.lit(1)).alias("_logins"))
    report = (keys.join(exists, "fio", "left").join(blocks, "fio", "left").join(login_counts, "fio", "left")
              .select("fio",
                      F.when(F.col("_exists").isNull(), F.lit("absent"))
                      .when(F.col("_blocked").isNotNull(), F.lit("blocked"))
                      .otherwise(F.lit("deleted")).alias("outcome"),
                      "_logins"))
    report = report.select("fio", "outcome",
                           F.when(F.col("outcome") == "deleted", F.coalesce(F.col("_logins"), F.lit(0)))
                           .otherwise(F.lit(0)).cast("long").alias("logins_removed"))
    deleted = report.where(F.col("outcome") == "deleted").select("fio")
    return report, anti_join(people, deleted, ["fio"]), anti_join(logins, deleted, ["fio"])


def cascade_rename(people: DataFrame, logins: DataFrame, renames: DataFrame, blocked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rename people; their logins follow.  Returns (applied pairs, new people, new logins).

    A pair applies when the old key exists, nothing blocks it, and the new
    key is non-null, unused and not claimed by another pair.
    """
    existing = people.select("fio").distinct()
    claims = renames.groupBy("new_fio").agg(F.count(F.lit(1)).alias("_claims"))
    pairs = (renames.where(F.col("old_fio").isNotNull() & F.col("new_fio").isNotNull())
             .join(existing.withColumnRenamed("fio", "old_fio"), "old_fio", "left_semi")
             .join(blocked.select(F.col("fio").alias("old_fio")).distinct(), "old_fio", "left_anti")
             .join(existing.withColumnRenamed("fio", "new_fio"), "new_fio", "left_anti")
             .join(claims.where(F.col("_claims") == 1).select("new_fio"), "new_fio", "left_semi")
             .select("old_fio", "new_fio"))
    mapping = pairs.withColumnRenamed("old_fio", "fio")

    def renamed(df: DataFrame) -> DataFrame:
        return (df.join(mapping, "fio", "left")
                .withColumn("fio", F.coalesce(F.col("new_fio"), F.col("fio"))).drop("new_fio")
                .select(*df.columns))

    return pairs, renamed(people), renamed(logins)


# ---------------------------------------------------------------------------
# Plain table changes
# ---------------------------------------------------------------------------

def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE df SET col = expr WHERE predicate`` as one projection.

    A null predicate leaves the row unchanged.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
                       for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM df WHERE predicate``; a null predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_by_key(df: DataFrame, updates: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` from ``updates`` (one row per key) on the rows with that key."""
    tagged = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns], F.lit(True).alias("_hit"))
    joined = df.join(tagged, list(key), "left")
    return joined.select(*[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in df.columns])


def delete_by_key(df: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys``."""
    return anti_join(df, keys.select(*key).distinct(), list(key))


def series(spark: SparkSession, start: int, stop: int, columns: Mapping[str, Column]) -> DataFrame:
    """Rows for the integers ``start..stop`` inclusive (column ``i``) with derived columns."""
    base = spark.range(start, stop + 1).withColumnRenamed("id", "i")
    return base.select("i", *[expr.alias(name) for name, expr in columns.items()])


def append(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``INSERT INTO table SELECT ...``: rows matched to the table's columns by name."""
    return table.unionByName(rows.select(*table.columns))

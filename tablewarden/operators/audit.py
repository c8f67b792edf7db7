"""Change auditing and history.

A change is ``(id, ts, actor, op, before, after)`` where the images are
structs of the table's columns (a missing image counts as all fields null).
Everything here is a stateless expression per change or an aggregate per
key, so the same functions drive the batch jobs and the streaming twins.

Values are compared and printed as text (decimals keep their scale), never
through JSON, which would print ``0.60`` as ``0.6``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.text import as_text, blank_if_null, differs
from ..functions.time import utc_date


def image_text(image: str, field: str) -> Column:
    """A field of an image as text; null when the image or the field is null."""
    return as_text(F.col(f"{image}.{field}"))


def changed_fields(fields: Sequence[str], before: str = "before", after: str = "after") -> Column:
    """Array of (column_name, old_text, new_text) for fields whose text differs."""
    items = [F.when(differs(image_text(before, f), image_text(after, f)),
                    F.struct(F.lit(f).alias("column_name"), image_text(before, f).alias("old_text"),
                             image_text(after, f).alias("new_text")))
             for f in fields]
    return F.array_compact(F.array(*items))


def audit_message(op: Column, fields: Sequence[str], key: Sequence[str],
                  before: str = "before", after: str = "after") -> Column:
    """``(k1,k2,k3) name: 'old' -> 'new'; ...`` for one change.

    The key prefix is taken from the after image for inserts and from the
    before image otherwise; nulls print empty, quotes are not escaped, and
    fields appear in the given order.  A change with no differing field
    prints the prefix and one space.
    """
    is_insert = F.lower(op) == "insert"
    parts = [blank_if_null(F.when(is_insert, F.col(f"{after}.{k}")).otherwise(F.col(f"{before}.{k}")))
             for k in key]
    prefix = F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
    items = [F.when(differs(image_text(before, f), image_text(after, f)),
                    F.concat(F.lit(f"{f}: '"), blank_if_null(image_text(before, f)), F.lit("' -> '"),
                             blank_if_null(image_text(after, f)), F.lit("'")))
             for f in fields]
    return F.concat(prefix, F.lit(" "), F.array_join(F.array(*items), "; "))


def distinct_changes(changes: DataFrame, id_col: str = "change_id") -> DataFrame:
    """One row per change id; re-delivered copies are identical."""
    return changes.dropDuplicates([id_col])


def audit_rows(changes: DataFrame, fields: Sequence[str], key: Sequence[str]) -> DataFrame:
    """(id, username, action, change, changed_on) for each change row given."""
    return changes.select(
        F.col("change_id").alias("id"), F.col("actor").alias("username"),
        F.lower(F.col("op")).alias("action"),
        audit_message(F.col("op"), fields, key).alias("change"),
        F.col("ts").alias("changed_on"))


def column_diff(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(change_id, column_name, old_text, new_text) for every differing field."""
    return (changes.select("change_id", F.inline(changed_fields(fields))))


def activity_by_actor(changes: DataFrame) -> DataFrame:
    """Per actor and UTC day: inserts, updates, deletes and their total."""
    def n(op: str) -> Column:
        return F.sum((F.col("op") == op).cast("long"))

    daily = (changes.groupBy("actor", utc_date("ts").alias("change_date"))
             .agg(n("insert").alias("inserts"), n("update").alias("updates"), n("delete").alias("deletes")))
    return daily.withColumn("total", F.col("inserts") + F.col("updates") + F.col("deletes"))


# ---------------------------------------------------------------------------
# Write-once storage partitioned by day
# ---------------------------------------------------------------------------

def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as exc:
        # A folder without any table file is what an interrupted first write leaves.
        if any(sign in str(exc) for sign in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


# Most distinct days of one append for which the stored side is pruned to
# exactly those partitions; beyond it the anti-join reads every partition.
PRUNE_DAYS_LIMIT = 4000


def append_new(spark: SparkSession, rows: DataFrame, path: str, id_col: str | Sequence[str], date_col: str,
               schema: str | None = None) -> None:
    """Append rows whose id (one or more columns) is not stored yet, partitioned by ``date_col``.

    Rows are first de-duplicated on the id.  Ids already stored are removed
    by an anti-join on (date, id): a row's date is a function of the row, so
    only the partitions of the incoming days can match.  Those days (a
    number bounded by the calendar, fetched up to a limit) become a literal
    partition filter on the stored side, so an append reads only the
    partitions it could collide with.  Stored files are never rewritten, and
    re-running with the same or a larger input adds only ids not stored yet.
    """
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    fresh = rows.dropDuplicates(ids)
    stored = read_if_exists(spark, path, schema)
    if stored is not None:
        days = [r[0] for r in fresh.select(date_col).distinct().limit(PRUNE_DAYS_LIMIT + 1).collect()]
        if len(days) <= PRUNE_DAYS_LIMIT:
            stored = stored.where(F.col(date_col).isin(*[d for d in days if d is not None])
                                  | (F.col(date_col).isNull() if None in days else F.lit(False)))
        fresh = fresh.join(stored.select(date_col, *ids), [date_col, *ids], "left_anti")
    # Rows of a day are brought together first, so the number of files follows the data.
    (fresh.select(*rows.columns).hint("rebalance", F.col(date_col))
     .write.mode("append").partitionBy(date_col).parquet(path))


# ---------------------------------------------------------------------------
# Point-in-time state
# ---------------------------------------------------------------------------

def _touches(changes: DataFrame, key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per (change, key it touches): the before key and the after key.

    ``present`` says whether the change leaves a row at that key (its after
    image has exactly this key, nulls comparing equal).
    """
    image = F.struct(*[F.col(f"after.{f}").alias(f) for f in fields])

    def side(img: str) -> DataFrame:
        same = F.lit(True)
        for k in key:
            same = same & F.col(f"after.{k}").eqNullSafe(F.col(f"{img}.{k}"))
        present = F.col("after").isNotNull() & same
        return (changes.where(F.col(img).isNotNull())
                .select(*[F.col(f"{img}.{k}").alias(k) for k in key], "ts", "change_id",
                        present.alias("present"), image.alias("image")))

    return side("before").unionByName(side("after"))


def _last(cond: Column | None = None) -> Column:
    """Latest touch by (ts, change_id): a max over a struct led by the order."""
    s = F.struct("ts", "change_id", "present", "image")
    return F.max(s if cond is None else F.when(cond, s))


def table_as_of(snapshot: DataFrame, changes: DataFrame, as_of: dt.datetime | None, key: Sequence[str],
                fields: Sequence[str], id_col: str = "seq") -> DataFrame:
    """The table as it stood at ``as_of``, or after all changes: snapshot overlaid with the last change per key.

    Changes up to ``as_of`` are reduced to the latest touch per key (a
    partial aggregate, so a key changed very often costs one row per task);
    untouched snapshot rows keep their id, rebuilt rows get a null id.
    """
    ch = distinct_changes(changes if as_of is None else changes.where(F.col("ts") <= F.lit(as_of)))
    last = _touches(ch, key, fields).groupBy(*key).agg(_last().alias("l"))
    untouched = snapshot.join(last.select(*key), list(key), "left_anti")
    rebuilt = (last.where(F.col("l.present"))
               .select(F.lit(None).cast("long").alias(id_col), *[F.col(f"l.image.{f}").alias(f) for f in fields]))
    return untouched.select(id_col, *fields).unionByName(rebuilt)


def change_capture(snapshot: DataFrame, changes: DataFrame, t1: dt.datetime, t2: dt.datetime,
                   key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Row-level change set between the states at ``t1`` and ``t2``.

    Only keys touched in (t1, t2] can differ, so the two states are built
    for those keys alone: one aggregate gives each key's last touch up to
    t1 and its last touch in the window, and the snapshot is consulted only
    for keys with no touch up to t1.
    """
    ch = distinct_changes(changes.where(F.col("ts") <= F.lit(t2)))
    in_window = F.col("ts") > F.lit(t1)
    per_key = (_touches(ch, key, fields).groupBy(*key)
               .agg(_last(~in_window).alias("a"), _last(in_window).alias("b"))
               .where(F.col("b").isNotNull()))
    snap = snapshot.select(*key, F.struct(*[F.col(f) for f in fields]).alias("s"))
    joined = per_key.join(snap, list(key), "left")
    a_row = (F.when(F.col("a").isNotNull(), F.when(F.col("a.present"), F.col("a.image")))
             .otherwise(F.col("s")))
    b_row = F.when(F.col("b.present"), F.col("b.image"))
    return _corrections(joined.select(*key, a_row.alias("before"), b_row.alias("after")), key, fields)


def _corrections(states: DataFrame, key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """What turns each key's row ``before`` into ``after``: key, ``op`` and both rows, where they differ."""
    diff = F.lit(False)
    for f in fields:
        diff = diff | differs(F.col(f"before.{f}"), F.col(f"after.{f}"))
    op = (F.when(F.col("before").isNull(), F.lit("insert"))
          .when(F.col("after").isNull(), F.lit("delete")).otherwise(F.lit("update")))
    return (states.where(F.col("before").isNotNull() | F.col("after").isNotNull())
            .where(F.col("before").isNull() | F.col("after").isNull() | diff)
            .select(*key, op.alias("op"), "before", "after"))


def undo_changes(snapshot: DataFrame, changes: DataFrame, undone: DataFrame, key: Sequence[str],
                 fields: Sequence[str]) -> DataFrame:
    """The corrections that take the changes ``undone`` (``change_id``) back out of the latest state, as in :func:`change_capture`.

    Only keys that such a change touched can differ.  Each gets the row that
    its last other change left, or that of the snapshot.
    """
    touches = _touches(distinct_changes(changes), key, fields).join(
        undone.select("change_id", F.lit(True).alias("undone")).distinct(), "change_id", "left")
    stays = F.col("undone").isNull()
    per_key = (touches.groupBy(*key).agg(_last().alias("a"), _last(stays).alias("b"), F.bool_or(~stays).alias("undone"))
               .where("undone"))
    snap = snapshot.select(*key, F.struct(*[F.col(f) for f in fields]).alias("s"))
    after = F.when(F.col("b").isNull(), F.col("s")).when(F.col("b.present"), F.col("b.image"))
    return _corrections(per_key.join(snap, list(key), "left").select(
        *key, F.when(F.col("a.present"), F.col("a.image")).alias("before"), after.alias("after")), key, fields)


# ---------------------------------------------------------------------------
# Every state of every key
# ---------------------------------------------------------------------------

def key_states(snapshot: DataFrame, changes: DataFrame, key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """The key columns, ``ts``, ``change_id``, ``before``, ``after`` and ``state`` of every touch of a key.

    ``state`` is the row that stands at the key afterwards, null if none does.
    A snapshot row is its key's first touch, without ``ts`` and ``change_id``.
    A change that moves a row touches two keys.
    """
    def row(image: str) -> Column:
        return F.when(F.col(image).isNotNull(), F.struct(*[F.col(f"{image}.{f}").alias(f) for f in fields])).alias(image)

    def key_of(image: str) -> Column:
        return F.when(F.col(image).isNotNull(), F.struct(*[F.col(f"{image}.{k}").alias(k) for k in key]))

    touched = F.explode(F.array_distinct(F.array_compact(F.array(key_of("before"), key_of("after")))))
    moves = (distinct_changes(changes).select("ts", "change_id", row("before"), row("after"), touched.alias("touched"))
             .select("touched.*", "ts", "change_id", "before", "after",
                     F.when(key_of("after").eqNullSafe(F.col("touched")), F.col("after")).alias("state")))
    types = {f.name: f.dataType for f in moves.schema}
    start = snapshot.select(*key, *[F.lit(None).cast(types[c]).alias(c) for c in ("ts", "change_id", "before", "after")],
                            F.struct(*fields).alias("state"))
    return start.unionByName(moves)


def row_history(snapshot: DataFrame, changes: DataFrame, key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Each key's periods of unchanged values: key, ``valid_from`` (inclusive), ``valid_to`` (exclusive), other fields.

    A null ``valid_from`` means that the snapshot had the values already, a
    null ``valid_to`` that they still hold.  Of changes at the same ``ts``
    only the last state shows.  All steps share one shuffle on the key.
    """
    by_time = Window.partitionBy(*key).orderBy("ts", "change_id")
    settled = (key_states(snapshot, changes, key, fields)
               .withColumn("same_time", F.lead("ts").over(by_time).eqNullSafe(F.col("ts")) & F.col("ts").isNotNull())
               .where(~F.col("same_time")))
    turns = settled.withColumn("previous", F.lag("state").over(by_time)).where(differs(F.col("previous"), F.col("state")))
    return (turns.withColumn("valid_to", F.lead("ts").over(by_time)).where(F.col("state").isNotNull())
            .select(*key, F.col("ts").alias("valid_from"), "valid_to", *[f"state.{f}" for f in fields if f not in key]))


def replay_check(snapshot: DataFrame, changes: DataFrame, key: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """``change_id, status`` of every distinct change replayed in order of ``ts`` and ``change_id``.

    ``missing_row``: no row stands at the key of ``before``; ``stale_row``: it
    differs from ``before``; ``key_taken``: a row moves or is added onto
    another; else ``ok``.  Every change takes effect whatever its status, so
    what a change meets is just what the last touch of its keys left.
    """
    by_time = Window.partitionBy(*key).orderBy("ts", "change_id")
    leaves_key = F.lit(False)
    for k in key:
        leaves_key = leaves_key | differs(F.col(f"before.{k}"), F.col(k))
    own = F.col("before").isNotNull() & ~leaves_key
    found = F.col("found")
    fault = (F.when(own & found.isNull(), 1).when(own & differs(found, F.col("before")), 2)
             .when(~own & found.isNotNull(), 3))
    faults = (key_states(snapshot, changes, key, fields).withColumn("found", F.lag("state").over(by_time))
              .where(F.col("change_id").isNotNull()).groupBy("change_id").agg(F.min(fault).alias("fault")))
    imageless = distinct_changes(changes).where(F.col("before").isNull() & F.col("after").isNull())
    status = (F.when(F.col("fault") == 1, "missing_row").when(F.col("fault") == 2, "stale_row")
              .when(F.col("fault") == 3, "key_taken").otherwise("ok"))
    return (faults.select("change_id", status.alias("status"))
            .unionByName(imageless.select("change_id", F.lit("ok").alias("status"))))

"""Join helpers: broadcasts behind a row-count check, left joins on keys that are often null or very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import checkpoint_root
from .text import any_null

# Upper bound on rows of a side we are willing to ship to every executor.
# A dimension over this size is joined by shuffle instead; adaptive
# execution may still broadcast it when its runtime size turns out small.
BROADCAST_ROW_LIMIT = 2_000_000

# Rows of one key that a left join leaves in one task.
BUSY_KEY_ROWS = 100_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a
    large input.  Used for dimensions whose size does not grow with the
    facts (departments, the grant list, one principal's entitlements).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def semi_join(df: DataFrame, other: DataFrame, on: list[str], how: str = "left_semi") -> DataFrame:
    """Semi- or anti-join on shared column names, keeping ``df``'s column order."""
    return df.join(other, on, how).select(*df.columns)


def anti_join(df: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    return semi_join(df, other, on, "left_anti")


def left_join(df: DataFrame, other: DataFrame, on: list[str], row_id: str) -> DataFrame:
    """Left join on columns that may be null in ``df``.

    Rows without a key match nothing.  They are spread by ``row_id``: joined
    on the key alone, all of them would go to one task.
    """
    key = F.xxhash64(*on)
    spread = F.when(any_null(on), F.xxhash64(row_id)).otherwise(key)
    return (df.withColumn("_spread", spread).join(other.withColumn("_spread", key), [*on, "_spread"], "left")
            .drop("_spread"))


def busy_left_join(df: DataFrame, other: DataFrame, on: str, row_id: str) -> DataFrame:
    """Left join on a column of which few values may make up a large part of ``df``.

    Keys with more than ``BUSY_KEY_ROWS`` rows are dealt to several tasks by
    ``row_id``, each with a copy of the rows of ``other`` for that key.
    Adaptive execution splits a frequent key only if it finds both sides
    shuffled for the join alone, which an aggregated side is not.
    """
    checkpoint_root(df.sparkSession)
    counted = df.groupBy(on).count().where(F.col("count") > BUSY_KEY_ROWS)
    busy = sized_broadcast(counted.select(on, F.ceil(F.col("count") / BUSY_KEY_ROWS).alias("_parts")).checkpoint())
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    dealt = df.join(busy, on, "left").withColumn("_part", F.pmod(F.xxhash64(row_id), parts)).drop("_parts")
    copies = other.join(busy, on, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts")
    return left_join(dealt, copies, [on, "_part"], row_id).drop("_part")

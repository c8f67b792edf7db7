"""Data-quality rules, each evaluated to a DataFrame of every violation.

Rules are declarative (columns, keys, references) and take the tables as
arguments.  Each check is one aggregate or one anti-join over the whole
table, partially aggregated before its shuffle, so a key that holds a
large part of the rows costs one combined row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import semi_join, sized_broadcast
from ..functions.text import any_null, key_values_text


def first_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """The row with the lowest ``order_col`` for each key value (all columns kept).

    A ``min`` over a struct led by the order column: a hash aggregate with
    map-side combine, rather than a window that would sort every key group
    inside one task.
    """
    rest = [c for c in df.columns if c not in key and c != order_col]
    best = df.groupBy(*key).agg(F.min(F.struct(order_col, *rest)).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) if c not in key else F.col(c) for c in df.columns])


def current_rows(raw: DataFrame, required: Sequence[str], key: Sequence[str], order_col: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One usable row per key: rows with every required column present, first by ``order_col``.

    ``columns`` limits the carried columns (key and order always kept), so
    a report that does not need a wide column never reads it: pruning
    cannot reach inside the aggregate that picks the first row.
    """
    kept = raw.where(~any_null(required))
    if columns is not None:
        keep = [c for c in raw.columns if c in set(key) | {order_col} | set(columns)]
        kept = kept.select(*keep)
    return first_per_key(kept, key, order_col)


def null_violations(df: DataFrame, id_col: str, required: Sequence[str]) -> DataFrame:
    """(id, column_name) for every required column that is null, in one pass."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return (df.select(id_col, missing.alias("_m")).where(F.size("_m") > 0)
            .select(id_col, F.explode("_m").alias("column_name")))


def rule_violations(df: DataFrame, rule: Column, cols: Sequence[str]) -> DataFrame:
    """Rows for which ``rule`` is false; a null rule result passes."""
    return df.where(~F.coalesce(rule, F.lit(True))).select(*cols)


def key_violations(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Key groups (nulls grouping together) with more than one row or a null part."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"), F.min(order_col).alias(f"min_{order_col}"))
    return groups.where((F.col("n_rows") > 1) | any_null(key))


def unique_violations(name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """(constraint_name, key_values, n_rows) for values shared by several rows; nulls never collide."""
    return (df.where(~any_null(key)).groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1)
            .select(F.lit(name).alias("constraint_name"), key_values_text(key).alias("key_values"), "n_rows"))


def reference_violations(name: str, child: DataFrame, child_cols: Sequence[str], parent: DataFrame,
                         parent_cols: Sequence[str]) -> DataFrame:
    """(constraint_name, key_values, n_rows) for referenced values with no parent.

    Children are grouped by the referencing value first (map-side combined),
    so the anti-join sees one row per distinct value, however skewed.
    """
    refs = (child.where(~any_null(child_cols)).groupBy(*child_cols)
            .agg(F.count(F.lit(1)).alias("n_rows")))
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
    return (refs.join(parents, list(child_cols), "left_anti")
            .select(F.lit(name).alias("constraint_name"), key_values_text(child_cols).alias("key_values"),
                    "n_rows"))


def parents_in_use(removed: DataFrame, refs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """(fio, referencing_table, n_refs) for removed keys still referenced.

    ``removed`` has one column ``fio``; ``refs`` lists (table name, table,
    referencing column).  References are counted per key before the join.
    """
    keys = removed.where(F.col("fio").isNotNull()).select("fio").distinct()
    parts = []
    for table_name, table, col in refs:
        counts = (table.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("fio"))
                  .agg(F.count(F.lit(1)).alias("n_refs")))
        parts.append(counts.join(keys, "fio", "left_semi")
                     .select("fio", F.lit(table_name).alias("referencing_table"), "n_refs"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_candidates(table_name: str, df: DataFrame, candidates: Sequence[Sequence[str]]) -> DataFrame:
    """One row per candidate key: rows, rows with a null part, distinct full keys, verdict.

    All candidates of one table are evaluated in a single aggregation;
    ``count(DISTINCT a, b, ...)`` skips tuples with a null part.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, cand in enumerate(candidates):
        aggs.append(F.sum(any_null(cand).cast("long")).alias(f"nulls_{i}"))
        aggs.append(F.count_distinct(*[F.col(c) for c in cand]).alias(f"distinct_{i}"))
    row = df.agg(*aggs)
    parts = []
    for i, cand in enumerate(candidates):
        parts.append(row.select(
            F.lit(table_name).alias("table_name"), F.array(*[F.lit(c) for c in cand]).alias("key_columns"),
            F.col("n_rows"), F.coalesce(F.col(f"nulls_{i}"), F.lit(0)).cast("long").alias("n_null_keys"),
            F.col(f"distinct_{i}").cast("long").alias("n_distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("valid", (F.col("n_null_keys") == 0) & (F.col("n_distinct_keys") == F.col("n_rows")))


def share_limits(people: DataFrame, departments: DataFrame, head_limit: Decimal,
                 staff_limit: Decimal, person: str = "fio") -> DataFrame:
    """Adds ``is_head`` and ``share_limit`` of the person in column ``person``.

    Heads are the distinct ``head_fio`` of departments, bounded by the
    departments table and broadcast behind a size check.
    """
    heads = sized_broadcast(departments.select(F.col("head_fio").alias(person)).distinct()
                            .withColumn("_head", F.lit(True)))
    return (people.join(heads, person, "left")
            .withColumn("is_head", F.col("_head").isNotNull()).drop("_head")
            .withColumn("share_limit", F.when(F.col("is_head"), F.lit(head_limit))
                        .otherwise(F.lit(staff_limit)).cast("decimal(8,2)")))


def share_totals(employment: DataFrame) -> DataFrame:
    """(fio, total_share) summed per person, partially aggregated."""
    return (employment.groupBy("fio")
            .agg(F.sum("share").cast("decimal(16,2)").alias("total_share")))


def quota_violations(employment: DataFrame, departments: DataFrame, head_limit: Decimal,
                     staff_limit: Decimal) -> DataFrame:
    """People whose total share is strictly above their limit."""
    return _over_limit(share_totals(employment), departments, head_limit, staff_limit)


def _over_limit(totals: DataFrame, departments: DataFrame, head_limit: Decimal, staff_limit: Decimal) -> DataFrame:
    totals = share_limits(totals, departments, head_limit, staff_limit)
    return (totals.where(F.col("total_share") > F.col("share_limit"))
            .select("fio", "total_share", "share_limit", "is_head"))


def share_moves(changes: DataFrame) -> DataFrame:
    """(fio, total_share): by how much changed rows move each person's total.

    ``changes`` has the rows ``before`` (null for inserts) and ``after`` (null
    for deletes).  Everyone who gained or lost a row or whose share changed is
    listed, even if it evens out; changes of other columns touch nobody.
    """
    def part(image: str, sign: int):
        return F.struct(F.col(f"{image}.fio").alias("fio"), (F.coalesce(F.col(f"{image}.share"), F.lit(0)) * sign).alias("share"))

    same = F.lit(True)
    for field in ("fio", "share"):
        same = same & F.col(f"before.{field}").eqNullSafe(F.col(f"after.{field}"))
    moved = changes.where(F.col("before").isNull() | F.col("after").isNull() | ~same)
    return share_totals(moved.select(F.explode(F.array(part("before", -1), part("after", 1))).alias("part"))
                        .select("part.*").where(F.col("fio").isNotNull()))


def moved_totals(totals: DataFrame, moves: DataFrame) -> DataFrame:
    """``totals`` (fio, total_share) brought up to date; people without rows left keep a total of 0."""
    return share_totals(totals.unionByName(moves).withColumnRenamed("total_share", "share"))


def quota_recheck(totals: DataFrame, moves: DataFrame, departments: DataFrame, head_limit: Decimal,
                  staff_limit: Decimal) -> DataFrame:
    """:func:`quota_violations` among the people in ``moves`` alone, from the ``totals`` before them.

    Of the stored totals only those of touched people are summed again, so
    the work beyond one narrow scan follows the changes, not the table.
    """
    touched = semi_join(totals, moves.select("fio"), ["fio"])
    return _over_limit(moved_totals(touched, moves), departments, head_limit, staff_limit)

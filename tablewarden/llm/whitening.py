"""Whitened embeddings: leading principal components scaled to unit variance.

The components come from subspace iteration.  Every pass over the vectors
multiplies their centred covariance with a narrow block of directions; a
Chebyshev polynomial of such products damps the directions with little
variance, then QR and Rayleigh-Ritz take the best directions left.  It ends
when the residuals certify the components.  Only blocks of the vectors'
dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.storage import stored

#: Entries are kept in whole steps of one over this number.
STEPS = 256
#: Directions iterated beyond the wanted ones; more of them mean fewer passes.
SPARE = 28
#: Products with the covariance between two orthogonalisations.
DEGREE = 8
#: Residuals are certified when below this share of the largest eigenvalue.
TOLERANCE = 1e-13


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1) if batch.num_rows else np.zeros((0, 0), np.int64)


def _summed(vectors: DataFrame, part, kind: str, size: int) -> np.ndarray:
    """The sum over all vectors of what ``part`` makes of a matrix of them, added up per task and then on Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch, "x"))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])

    out = np.zeros(size, dtype=np.int64 if kind == "long" else np.float64)
    for row in vectors.select("x").mapInArrow(add, f"i long, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).collect():
        out[row["i"]] = row["v"]
    return out


def covariance_times(vectors: DataFrame, mean: np.ndarray, n: int, block: np.ndarray) -> np.ndarray:
    """The vectors' covariance times ``block``: one pass, each vector centred before it is multiplied."""

    def part(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ (centred @ block)).ravel()

    return _summed(vectors, part, "double", block.size).reshape(block.shape) / n


def leading_components(vectors: DataFrame, mean: np.ndarray, n: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of the covariance, and their unit eigenvectors as columns."""
    size = min(len(mean), wanted + SPARE)
    block, _ = np.linalg.qr(np.random.default_rng(11).normal(size=(len(mean), size)))
    low, best = np.inf, np.inf
    while True:
        product = covariance_times(vectors, mean, n, block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, block, product = values[::-1], block @ turn[:, ::-1], product @ turn[:, ::-1]
        errors = np.linalg.norm(product - block * values, axis=0)
        error = errors[:wanted].max()
        # Rounding ends progress just above the tolerance at times; the last block is the best then.
        if error <= TOLERANCE * values[0] or (error <= 1e-10 * values[0] and error > best / 4):
            return values[:wanted], block[:, :wanted]
        best = min(best, error)
        # The unwanted variances lie between the block's least one and their own least, which lies near the block's.
        low = max(min(low, values[-1] - errors.max()), 0.0)
        centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-12 * values[0])
        before, now = block, (product - centre * block) / half
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (covariance_times(vectors, mean, n, now) - centre * now) / half - before
            scale = np.abs(now).max()
            before, now = before / scale, now / scale
        block, _ = np.linalg.qr(now)


def whole_steps(vector: Column) -> Column:
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * STEPS).cast("long"))


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """``components`` rows per vector: its whitened coordinate along each leading component.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Rows whose vector is
    null, empty or holds null or non-finite entries are dropped, as are those
    of another length than the most common one (the longer one if several
    are).  Entries are rounded down to whole steps.  Mean and covariance are
    those of the distinct vectors, ``n`` of them; repeated rows all get their
    result.  ``explained`` is the component's share of the total variance,
    ``deviation`` the exact squared distance of ``n`` times the vector from
    the sum of all (null where that exceeds 64 bits), ``identity_error`` how
    far the whitened covariance is from the identity at most.  ``whitened`` is
    null along directions without variance.  Vectors shorter than
    ``components`` have one component per entry.  Other columns are ignored,
    and an empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select("vec_id", whole_steps(F.col("embedding")).alias("x"))
    common = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    out = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if common is None:
        return embeddings.sparkSession.createDataFrame([], f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, {out}")
    d = common["d"]
    rows = rows.where(F.size("x") == d)
    vectors = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long", d + 1)
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    total = _summed(vectors, lambda x: np.array([((x - mean) ** 2).sum()]), "double", 1)[0] / n
    values, axes = leading_components(vectors, mean, n, min(components, d)) if total else (np.zeros(min(components, d)), np.eye(d)[:, :components])
    flat = values <= 1e-12 * total
    scale = np.where(flat, np.nan, 1 / np.sqrt(np.where(flat, 1, values)))
    whitened_covariance = (axes * scale).T @ covariance_times(vectors, mean, n, axes * scale)
    error = np.nanmax(np.abs(whitened_covariance - np.eye(len(values))), initial=0.0)
    explained = values / total if total else values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch, "x")
            if not len(x):
                continue
            far = n * x - sums
            deviation, exact = (far * far).sum(axis=1), (far.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
            whitened = ((x - mean) @ axes * scale).ravel()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(x) * k, n)), pa.array(np.repeat(deviation, k), mask=np.repeat(~exact, k)),
                 pa.array(whitened, mask=np.isnan(whitened)), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, {out}")

"""Near-duplicate documents by HyperMinHash.

A document's set of word shingles is kept as registers: the smallest hash of
each bucket, stored as its number of leading zeros and a few mantissa bits.
Documents whose registers agree in a whole band are candidates.  Candidates
are brought together in blocks with their full sets, screened by the Jaccard
estimate from their registers, corrected for registers that agree by chance,
and linked only if their sets are similar enough.

Equal sets are one node, so groups of copies never form pairs.  Within a block
only links that join two components are kept, so a group of n near copies
yields n - 1 links.

Candidates that shared bands chain together form a cluster.  All blocks of a
cluster meet, unless there are so many that comparing the documents of each
shared band on their own copies fewer sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.components import connected_components
from tablewarden.llm.hashing import LOWER, Words, mixed, shingle_sets, slices
from tablewarden.llm.storage import stored

#: Registers that must agree in a band, and the chance to miss a pair that is just similar enough.
BAND_REGISTERS = 10
MISS_CHANCE = 1e-5
MANTISSA_BITS = 10
#: A candidate is dropped if its estimate is so many standard errors too low.
SCREEN_ERRORS = 4.5
#: Documents and shingles compared in one block.
BLOCK_DOCUMENTS = 2048
BLOCK_SHINGLES = 2_000_000
#: A cluster of more blocks is compared band by band.
CLUSTER_BLOCKS = 32


def bands_for(threshold: float) -> int:
    """Bands needed to find a pair of the threshold's similarity but for the chance to miss it."""
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - threshold ** BAND_REGISTERS))


def registers(shingles: np.ndarray, buckets: int) -> np.ndarray:
    """Leading zeros and mantissa of each bucket's smallest hash, in 16 bits; 0 marks an empty bucket.

    ``shingles`` are sorted, so a bucket is a range of hashes and its smallest comes first.
    """
    width = (1 << 64) // buckets + 1
    starts = np.arange(buckets, dtype=np.uint64) * np.uint64(width)
    at = np.searchsorted(shingles, np.append(starts, np.uint64((1 << 64) - 1)))
    full = at[1:] > at[:-1]
    offset = (shingles[at[:-1][full]] - starts[full]).astype(np.float64) + 1
    fraction, exponent = np.frexp(offset / width)
    zeros = np.minimum(-exponent, 62)
    out = np.zeros(buckets, dtype=np.uint16)
    out[full] = ((zeros + 1) << MANTISSA_BITS) + ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return out


def filled(values: np.ndarray, priority: np.ndarray) -> np.ndarray:
    """Empty registers borrow from the full register that ranks first for them, alike in all documents."""
    full, empty = np.flatnonzero(values), np.flatnonzero(values == 0)
    if len(full) and len(empty):
        values = values.copy()
        values[empty] = values[full[np.argmin(priority[np.ix_(empty, full)], axis=1)]]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    bands = values.reshape(-1, BAND_REGISTERS).astype(np.uint64)
    weights = mixed(np.arange(1, BAND_REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    return mixed((bands * weights).sum(axis=1, dtype=np.uint64) + mixed(np.arange(len(bands), dtype=np.uint64)))


def _sketches(shingle_words: int, bands: int):
    """Task side: a document's number of shingles, a 128-bit key of its set, and its band keys."""
    buckets = bands * BAND_REGISTERS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        priority = np.random.default_rng(1).integers(0, 1 << 32, (buckets, buckets), dtype=np.uint32)
        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1).to_pylist()
            for part in slices(texts):
                sets = shingle_sets(Words(texts[part], LOWER), shingle_words)
                keys = [band_keys(filled(registers(s, buckets), priority)).view(np.int64) if len(s) else [] for s in sets]
                yield pa.RecordBatch.from_arrays([
                    doc_ids[part], pa.array([len(s) for s in sets], type=pa.int64()),
                    pa.array([s.sum(dtype=np.uint64).view(np.int64) for s in sets], type=pa.int64()),
                    pa.array([mixed(s).sum(dtype=np.uint64).view(np.int64) for s in sets], type=pa.int64()),
                    pa.array(keys, type=pa.list_(pa.int64())),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _with_sets(shingle_words: int):
    """Task side: each row's text replaced by its set of shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rest = batch.drop_columns("text")
            for part in slices(texts):
                sets = shingle_sets(Words(texts[part], LOWER), shingle_words)
                yield rest[part].append_column("shingles", pa.array([s.tobytes() for s in sets], type=pa.binary()))

    return run


def similar_links(ids: list[int], sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that connect all components of pairs with Jaccard similarity of ``threshold`` or more."""
    buckets = bands_for(threshold) * BAND_REGISTERS
    sketch = np.stack([registers(s, buckets) for s in sets])
    sizes = np.array([len(s) for s in sets])
    root, links = np.arange(len(ids)), []
    chance = 2.0 ** -MANTISSA_BITS / 2
    percent = round(100 * threshold)
    for i in range(len(ids) - 1):
        rest = np.flatnonzero(root[i + 1:] != root[i]) + i + 1
        rest = rest[np.minimum(sizes[rest], sizes[i]) * 100 >= percent * np.maximum(sizes[rest], sizes[i])]
        if not len(rest):
            continue
        used = ((sketch[rest] | sketch[i]) != 0).sum(axis=1)
        agree = ((sketch[rest] == sketch[i]) & (sketch[i] != 0)).sum(axis=1) / used
        estimate = (agree - chance) / (1 - chance)
        error = np.sqrt(threshold * (1 - threshold) / used)
        for j in rest[estimate >= threshold - SCREEN_ERRORS * error].tolist():
            if root[i] == root[j]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                links.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
    return links


def _link_cells(threshold: float):
    """Task side: the links of every group of candidates in a cell."""
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("cluster", "ascending"), ("doc_id", "ascending")])
        ids = cell["doc_id"].to_pylist()
        sets = [np.frombuffer(s, dtype=np.uint64) for s in cell["shingles"].to_pylist()]
        first = np.flatnonzero(np.diff(cell["cluster"].to_numpy(), prepend=np.nan)).tolist() if len(ids) else []
        links: list[tuple[int, int]] = []
        for a, b in zip(first, [*first[1:], len(ids)]):
            links += similar_links(ids[a:b], sets[a:b], threshold)
        return pa.table({"a": pa.array([a for a, _ in links], type=pa.int64()),
                         "b": pa.array([b for _, b in links], type=pa.int64())})

    return run


def _blocks() -> Column:
    """Blocks needed for a group of documents."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")


def _meetings(cells: int) -> Column:
    """The cells where a node meets the others of its ``cluster``.

    Small clusters share cells; a large one is cut into blocks, and each two blocks meet in a cell.
    """
    block, zero = F.pmod(F.xxhash64("node"), "blocks"), F.lit(0).cast("long")

    def cell(owner: Column, x: Column, y: Column) -> Column:
        return F.struct(F.col("cluster"), owner.alias("owner"), x.alias("x"), y.alias("y"))

    shared = F.array(cell(F.lit(-1).cast("long"), F.pmod(F.xxhash64("cluster"), F.lit(cells)), zero))
    own = F.transform(F.sequence(zero, F.col("blocks") - 1), lambda other: cell(F.col("cluster"), F.least(block, other), F.greatest(block, other)))
    return F.when(F.col("blocks") == 1, shared).otherwise(own).alias("cells")


def _by_band(nodes: DataFrame, banded: DataFrame) -> DataFrame:
    """``nodes`` once for each band they share with others, the band being their cluster.

    Of bands with the same documents one is enough.
    """
    members = nodes.join(banded, nodes["node"] == banded["doc_id"]).select("node", "n_shingles", F.col("band").alias("cluster"))
    same = [F.bit_xor(F.xxhash64("node")).alias("same_a"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("same_b")]
    bands = (members.groupBy("cluster").agg(F.count("*").alias("n"), _blocks(), *same).where("n > 1")
             .groupBy("n", "blocks", "same_a", "same_b").agg(F.min("cluster").alias("cluster")))
    return members.join(bands.select("cluster", "blocks"), "cluster")


def near_duplicates(documents: DataFrame, threshold: float = 0.85, shingle_words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    lower-cased word shingles reaches ``threshold`` (a whole percentage).
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A text
    with fewer words than a shingle is one shingle.  Null, empty and blank
    texts have none and are linked with nothing.  Rows without a ``doc_id``
    come back unlinked, without a component.  An empty table gives an empty
    result; other columns are not read.
    """
    texts = documents.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(
        _sketches(shingle_words, bands_for(threshold)),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    first_of_set = stored(linkable.groupBy(same_set).agg(F.min("doc_id").alias("first_id")), "sets")

    banded = (linkable.join(first_of_set, same_set).where("doc_id = first_id")
              .select("doc_id", F.explode(F.array_distinct("bands")).alias("band")))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    clusters = connected_components(banded.join(shared, "band").where("doc_id > first_id")
                                    .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))

    clusters = stored(clusters.join(first_of_set, clusters["node"] == first_of_set["first_id"])
                      .select("node", F.col("component").alias("cluster"), "n_shingles"), "clusters")
    sizes = clusters.groupBy("cluster").agg(_blocks(), F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    total = sizes.agg(F.sum("shingles"), F.sum("n"), F.max("blocks")).first()
    cells = max(1, math.ceil((total[0] or 0) / BLOCK_SHINGLES), math.ceil((total[1] or 0) / BLOCK_DOCUMENTS))
    nodes = clusters.join(sizes.select("cluster", "blocks"), "cluster")
    placed = nodes.where(F.col("blocks") <= CLUSTER_BLOCKS).select("node", _meetings(cells))
    if (total[2] or 0) > CLUSTER_BLOCKS:
        chained = _by_band(nodes.where(F.col("blocks") > CLUSTER_BLOCKS).select("node", "n_shingles"), banded)
        placed = placed.unionByName(chained.select("node", _meetings(cells * bands_for(threshold)))
                                    .groupBy("node").agg(F.flatten(F.collect_list("cells")).alias("cells")))
    # The placed documents grow with the input, so the texts are joined by a shuffle at every size.
    links = (texts.join(placed.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id")
             .mapInArrow(_with_sets(shingle_words), "doc_id long, cells array<struct<cluster: long, owner: long, x: long, y: long>>, shingles binary")
             .select("doc_id", "shingles", F.explode("cells").alias("cell"))
             .select("doc_id", "shingles", "cell.*")
             .groupBy("owner", "x", "y").applyInArrow(_link_cells(threshold), "a long, b long"))
    components = connected_components(links)

    named = (first_of_set.join(components, first_of_set["first_id"] == components["node"], "left")
             .select(*same_set, F.coalesce("component", "first_id").alias("component_id")))
    return (sketches.drop("bands").join(named, same_set, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))

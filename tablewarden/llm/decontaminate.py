"""Find test items that leaked into documents, however long the documents are.

Items are partitioned by size.  For a partition, documents are read as
overlapping segments about as long as its items, so an item's share of a
segment stays high enough for MinHash: an item is a candidate where one of its
minima is also a segment's minimum.  Segment minima are built from those of
short blocks, for one hash function at a time.  Candidates are verified by exact
containment of the item's shingles in the whole document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.hashing import PLAIN, Words, mixed, shingle_sets, slices

#: Hash functions; a segment that holds 0.8 of an item of its size is missed with a chance below 2e-6.
MINIMA = 64
#: Items that one pass over the documents looks for; more take further passes.
ITEMS_PER_PASS = 20_000
_FACTORS = (mixed(np.arange(1, MINIMA + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_PROBE_BITS = 16


class Items:
    """Test items of one pass: their shingle sets, and their minima by partition."""

    def __init__(self, ids: list, sets: list[np.ndarray]):
        self.ids, self.sets = ids, sets
        groups: dict[int, list[int]] = defaultdict(list)
        for i, s in enumerate(sets):
            groups[1 << (len(s) - 1).bit_length()].append(i)
        #: By block size: for each hash function, quick filter, sorted minima and whose they are.
        self.partitions = {}
        for size, members in sorted(groups.items()):
            minima = np.stack([(folded(sets[i])[:, None] * _FACTORS).min(axis=0) for i in members])
            order = np.argsort(minima, axis=0, kind="stable")
            probe = np.zeros((MINIMA, 1 << _PROBE_BITS), dtype=bool)
            for k in range(MINIMA):
                probe[k, minima[:, k] & ((1 << _PROBE_BITS) - 1)] = True
            self.partitions[size] = probe, np.take_along_axis(minima, order, axis=0), np.array(members)[order]


def folded(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def candidates(items: Items, hashes: np.ndarray, text: np.ndarray, n_texts: int) -> set[tuple[int, int]]:
    """(text, item) where a segment of the text and the item share a minimum."""
    found: set[tuple[int, int]] = set()
    if not len(hashes):
        return found
    # Blocks begin anew in each text; a text's last block may be shorter.
    first = np.searchsorted(text, np.arange(n_texts))
    within = np.arange(len(text)) - first[text]
    blocks, before = [], np.arange(len(text))
    for size in items.partitions:
        starts = np.flatnonzero(within % size == 0)
        blocks.append((np.searchsorted(before, starts), text[starts]))
        before = starts
    values = folded(hashes)
    for k, factor in enumerate(_FACTORS):
        minima = values * factor
        for (joined, owner), (probe, known, members) in zip(blocks, items.partitions.values()):
            minima = np.minimum.reduceat(minima, joined)  # join neighbouring blocks of a text
            same = owner[1:] == owner[:-1]
            segments = minima.copy()
            segments[:-1][same] = np.minimum(minima[:-1], minima[1:])[same]
            at = np.flatnonzero(probe[k, segments & ((1 << _PROBE_BITS) - 1)])
            a, b = (np.searchsorted(known[:, k], segments[at], side) for side in ("left", "right"))
            for n in np.flatnonzero(a < b).tolist():
                found.update((int(owner[at[n]]), int(i)) for i in members[a[n]:b[n], k])
    return found


def _search(ids: list, texts: list[str], shingle_words: int, containment: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An item of fewer words than a shingle is one shingle of its own length.
        lengths = np.minimum(np.diff(Words(texts, PLAIN).first), shingle_words)
        groups = {}
        for length in np.unique(lengths).tolist():
            members = np.flatnonzero(lengths == length).tolist()
            groups[length] = Items([ids[i] for i in members], shingle_sets(Words([texts[i] for i in members], PLAIN), length))
        for batch in batches:
            doc_ids, bodies = batch.column(0), batch.column(1).to_pylist()
            for part in slices(bodies):
                words, rows = Words(bodies[part], PLAIN), []
                for length, items in groups.items():
                    hashes, _, text = words.windows(length)
                    for i, item in sorted(candidates(items, hashes, text, len(bodies[part]))):
                        wanted = items.sets[item]
                        a, b = np.searchsorted(text, [i, i + 1])
                        shared = int(np.isin(wanted, hashes[a:b]).sum())
                        if shared >= containment * len(wanted):
                            rows.append((doc_ids[part.start + i].as_py(), items.ids[item], shared, len(wanted)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in zip(*rows)],
                                                     names=["doc_id", "item_id", "n_shared", "n_shingles"])

    return run


def find_leaks(documents: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles`` where a document holds enough of an item.

    ``n_shared`` of the item's ``n_shingles`` word shingles occur in the
    document; case and ASCII punctuation do not count.  ``items`` has
    ``item_id`` and ``text``; items without words match nothing, and an item
    with fewer words than a shingle matches wherever just these words stand.
    Null and empty texts hold nothing.  Repeated rows are reported each.
    Without items or documents the result is empty.
    """
    has_word = F.regexp_like("text", F.lit("[^\\p{Punct}\\x20\\x09-\\x0D]"))
    items = items.select("item_id", "text").where(has_word & F.col("item_id").isNotNull())
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found = None
    for number in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas()
        if len(some):
            leaks = documents.select("doc_id", "text").mapInArrow(
                _search(some["item_id"].tolist(), some["text"].tolist(), shingle_words, containment),
                "doc_id long, item_id long, n_shared long, n_shingles long")
            found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        found = documents.sparkSession.createDataFrame([], "doc_id long, item_id long, n_shared long, n_shingles long")
    return found

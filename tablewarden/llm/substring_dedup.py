"""Remove passages that an earlier document already has.

Every window of a fixed number of words gets a Rabin-Karp hash.  Documents
are dealt in chunks of neighbouring ids; a chunk sends each distinct hash
once, so a passage that fills a third of all documents weighs one entry a
chunk.  Spark brings equal hashes together, tells each chunk which of its
windows occur in an earlier chunk, and the chunk merges all repeated windows
into maximal intervals and cuts them out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.hashing import Words, slices
from tablewarden.llm.storage import given_columns, stored, with_others

#: Documents whose ids differ only in so many low bits are handled together, up to so many bytes of text.
CHUNK_BITS = 10
CHUNK_BYTES = 32 << 20
#: Text whose window hashes are compared in one bucket, on average.
BUCKET_BYTES = 64 << 20
#: A task sends what it has gathered once it holds so many hashes.
HELD_HASHES = 4_000_000


def packed(hashes: np.ndarray) -> bytes:
    """Sorted 64-bit hashes as byte planes of their differences, which compress well in a shuffle."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(planes: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(planes, dtype=np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def _chunk_hashes(window: int, buckets: int):
    """Task side: the distinct window hashes of every chunk, by bucket of the hash range."""
    width = np.uint64((1 << 64) // buckets + 1)
    cuts = np.arange(1, buckets, dtype=np.uint64) * width

    def send(held: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for chunk, parts in held.items():
            hashes = np.unique(np.concatenate(parts))
            parts = np.split(hashes, np.searchsorted(hashes, cuts))
            full = [k for k, part in enumerate(parts) if len(part)]
            if full:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, type=pa.int64()), pa.array([chunk] * len(full), type=pa.int64()),
                     pa.array([packed(parts[k]) for k in full], type=pa.binary())], names=["bucket", "chunk", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            known = batch.column("doc_id").is_valid().to_pylist()
            texts = [t if k else None for t, k in zip(batch.column("text").to_pylist(), known)]
            chunks = batch.column("_chunk").to_numpy(zero_copy_only=False)
            for part in slices(texts):
                hashes, _, text = Words(texts[part]).windows(window)
                chunk = chunks[part][text]
                for one in np.unique(chunk).tolist():
                    held.setdefault(one, []).append(hashes[chunk == one])
                size += len(hashes)
                if size >= HELD_HASHES:
                    yield from send(held)
                    held, size = {}, 0
        yield from send(held)

    return run


def _seen_earlier(table: pa.Table) -> pa.Table:
    """Of one bucket: per chunk, the hashes that a chunk of lower ids has too."""
    table = table.sort_by("chunk")
    parts = [unpacked(planes) for planes in table["hashes"].to_pylist()]
    hashes = np.concatenate(parts)
    chunk = np.repeat(table["chunk"].to_numpy(), [len(p) for p in parts])
    order = np.argsort(hashes, kind="stable")
    hashes, chunk = hashes[order], chunk[order]
    new = np.concatenate(([True], hashes[1:] != hashes[:-1]))
    earliest = chunk[np.flatnonzero(new)][np.cumsum(new) - 1]
    later = np.flatnonzero(chunk != earliest)
    later = later[np.argsort(chunk[later], kind="stable")]
    found, first = np.unique(chunk[later], return_index=True)
    return pa.table({"_chunk": pa.array(found, type=pa.int64()),
                     "hashes": pa.array([packed(part) for part in np.split(hashes[later], first[1:])][:len(found)], type=pa.binary())})


def _repeated_words(words: Words, window: int, doc_ids: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window that a document with a smaller id has."""
    hashes, start, text = words.windows(window)
    repeated = np.zeros(len(hashes), dtype=bool)
    if len(earlier):
        repeated |= earlier[np.minimum(np.searchsorted(earlier, hashes), len(earlier) - 1)] == hashes
    order = np.argsort(hashes, kind="stable")  # texts come in ascending id
    new = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))[:len(order)]
    ids = doc_ids[text[order]]
    repeated[order] |= ids != ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    edges = np.bincount(start[repeated], minlength=len(words.starts) + 1)
    edges = edges - np.bincount(start[repeated] + window, minlength=len(edges))[:len(edges)]
    return np.cumsum(edges)[:len(words.starts)] > 0


def _without(words: Words, removed: np.ndarray, a: int, b: int) -> str:
    """The text of words a..b with each removed run cut out up to the next kept word."""
    begin = words.starts[a:b]
    change = np.flatnonzero(np.diff(removed[a:b], prepend=False, append=False))
    kept, at = [], begin[0]
    for first, past in zip(change[0::2], change[1::2]):
        kept.append(words.bytes[at:begin[first]])
        at = begin[past] if past < b - a else words.ends[b - 1]
    return b"".join([*kept, words.bytes[at:words.ends[b - 1]]]).decode("utf-8", "surrogatepass")


def _chunked(documents: DataFrame) -> tuple[DataFrame, int]:
    """``documents`` with the lowest id of their chunk as ``_chunk``, and the bytes of all texts.

    Where neighbouring documents are too long for one chunk, it is cut between ids.
    """
    doc_id = F.coalesce("doc_id", F.xxhash64("text"))
    neighbours = F.shiftleft(F.shiftright("_id", CHUNK_BITS), CHUNK_BITS).alias("_neighbours")
    sizes = documents.groupBy(doc_id.alias("_id")).agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size"))
    before = F.sum("size").over(Window.partitionBy("_neighbours").orderBy("_id")) - F.col("size")
    parts = (sizes.select("_id", "size", neighbours).withColumn("part", F.floor(before / CHUNK_BYTES))
             .groupBy("_neighbours", "part").agg(F.min("_id").alias("start"), F.sum("size").alias("size")))
    parts = stored(parts, "chunks")
    # One start for each CHUNK_BYTES of text at most.
    starts = parts.where("part > 0").groupBy("_neighbours").agg(F.collect_list("start").alias("_starts"))
    chunk = F.coalesce(F.array_max(F.filter("_starts", lambda start: start <= F.col("_id"))), "_neighbours")
    chunks = (documents.withColumn("_id", doc_id).select("*", neighbours).join(F.broadcast(starts), "_neighbours", "left")
              .withColumn("_chunk", chunk).drop("_id", "_neighbours", "_starts"))
    return chunks, parts.agg(F.sum("size")).first()[0] or 0


def remove_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` words around it also occurs in a
    document with a smaller ``doc_id``; windows are judged on the texts as
    given.  Texts that lose nothing stay as they are, as do rows without a
    ``doc_id``.  Null texts have no words and stay null.  Rows that share a
    ``doc_id`` take nothing from each other.  An empty table gives an empty
    result.  Input columns named ``n_words`` or ``n_removed`` are replaced.
    """
    documents = documents.drop("n_words", "n_removed")
    columns = given_columns(documents, ("doc_id", "text"))
    documents = with_others(documents, "doc_id", "text")
    chunks, size = _chunked(documents)
    chunks = chunks.repartition("_chunk")
    buckets = max(8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / BUCKET_BYTES))
    earlier = (chunks.mapInArrow(_chunk_hashes(window, buckets), "bucket long, chunk long, hashes binary")
               .groupBy("bucket").applyInArrow(_seen_earlier, "_chunk long, hashes binary"))

    def cut(rows: pa.Table, seen: pa.Table) -> pa.Table:
        rows = rows.drop_columns("_chunk").sort_by("doc_id")
        texts = rows["text"].to_pylist()
        known = rows["doc_id"].is_valid().to_numpy()
        words = Words([t if k else None for t, k in zip(texts, known.tolist())])
        hashes = np.sort(np.concatenate([np.empty(0, dtype=np.uint64), *map(unpacked, seen["hashes"].to_pylist())]))
        removed = _repeated_words(words, window, rows["doc_id"].fill_null(0).to_numpy(), hashes)
        before = np.concatenate(([0], np.cumsum(removed)))
        n_removed = before[words.first[1:]] - before[words.first[:-1]]
        for i in np.flatnonzero(n_removed).tolist():
            texts[i] = _without(words, removed, words.first[i], words.first[i + 1])
        n_words = np.diff(words.first)
        for i in np.flatnonzero(~known).tolist():
            n_words[i] = len((texts[i] or "").encode("utf-8", "surrogatepass").split())
        at = rows.column_names.index("text")
        rows = rows.set_column(at, "text", pa.array(texts, type=rows["text"].type))
        return rows.append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(n_removed))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return (chunks.groupBy("_chunk").cogroup(earlier.groupBy("_chunk"))
            .applyInArrow(cut, f"{schema}, n_words long, n_removed long")
            .select(*columns, "n_words", "n_removed"))

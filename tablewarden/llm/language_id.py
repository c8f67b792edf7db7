"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its letter trigrams, hashed into a fixed number
of slots and normalised.  Document frequencies come from all labelled
documents; centroids are clusters of a bounded sample of them.  How far a text
may be from its centroid is learnt from all labelled documents again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.hashing import slices
from tablewarden.llm.storage import stored

SLOTS = 1 << 15
#: Centroids of one language, so that its genres and spellings need not meet in one point.
CENTROIDS = 4
#: The sample for clustering: so many documents of a language at most, of at most so many characters each.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 20_000
ROUNDS = 8
#: The share of a language's labelled documents that may be farther from its centroids than accepted texts.
OUTLIERS = 0.005
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter; those beyond the basic plane all count as letters."""
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(1 << 16)] + [True]))
    return _letters[0][np.minimum(codes, 1 << 16)]


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, slot and count of every distinct trigram whose middle is a letter.

    Case is folded, and all other characters count as one kind of gap.
    """
    raw = [(t or "").lower().encode("utf-32-le", "surrogatepass") for t in texts]
    codes = np.frombuffer(b"\0\0\0\0".join([b"", *raw, b""]), dtype=np.uint32)
    text = np.repeat(np.arange(len(raw)), [len(r) // 4 + 1 for r in raw])
    letter = _is_letter(codes)
    codes = np.where(letter, codes, 0).astype(np.uint32)
    middle = np.flatnonzero(letter)
    mixed = codes[middle - 1] * np.uint32(0x9E3779B1) + codes[middle] * np.uint32(0x85EBCA77) + codes[middle + 1] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    slot = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17)
    keys = np.sort(text[middle] * SLOTS + slot)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] // SLOTS, keys[first] % SLOTS, np.diff(first, append=len(keys))


def weights(text: np.ndarray, slot: np.ndarray, count: np.ndarray, rarity: np.ndarray, n: int) -> np.ndarray:
    """Normalised TF-IDF of each trigram in its text."""
    weight = (1 + np.log(count)) * rarity[slot]
    norm = np.sqrt(np.bincount(text, weight ** 2, n))
    return weight / np.maximum(norm[text], 1e-12)


def cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """At most ``k`` unit centroids of unit vectors, by spherical k-means from the farthest points."""
    centroids = vectors.mean(axis=0, keepdims=True)
    for _ in range(1, min(k, len(vectors))):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(ROUNDS):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)])
    return centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each slot occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS + 1, dtype=np.int64)
        for batch in batches:
            rows = batch.column("text").to_pylist()
            found[SLOTS] += len(rows)
            for part in slices(rows):
                found += np.bincount(trigrams(rows[part])[1], minlength=SLOTS + 1)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(found[used], pa.int64())], ["slot", "n"])

    found = np.zeros(SLOTS + 1, dtype=np.int64)
    for row in texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():
        found[row["slot"]] = row["n"]
    return found[:SLOTS], int(found[SLOTS])


def fit(labelled: DataFrame) -> dict:
    """The rarity of each slot, and centroids with their languages, from ``doc_id``, ``text`` and ``lang``."""
    frequency, n = document_frequencies(labelled)
    rarity = (np.log((n + 1) / (frequency + 1)) + 1).astype(np.float32)
    order = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    short = labelled.where(F.length("text") <= SAMPLE_CHARACTERS)
    chosen = short.select("doc_id", "lang").withColumn("place", order).where(F.col("place") <= SAMPLE_DOCUMENTS).select("doc_id", "lang").distinct()
    sample = short.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, slot, count = trigrams(batch.column("text").to_pylist())
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            weight = weights(text, slot, count, rarity, batch.num_rows).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), *(pa.array([v[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()) for v in (slot.astype(np.uint16), weight))],
                ["lang", "slots", "weights"])

    # Copies share their place in the sample; so many rows are enough in any case.
    rows = sample.mapInArrow(vectorise, "lang string, slots binary, weights binary").where("octet_length(slots) > 0").toPandas()
    languages, centroids = [], []
    for lang, group in rows.groupby("lang", sort=True):
        group = group.sort_values(["slots", "weights"]).head(SAMPLE_DOCUMENTS)
        vectors = np.zeros((len(group), SLOTS), dtype=np.float32)
        for vector, slot, weight in zip(vectors, group["slots"], group["weights"]):
            vector[np.frombuffer(slot, np.uint16)] = np.frombuffer(weight, np.float32)
        centroids.append(cluster(vectors, CENTROIDS))
        languages += [lang] * len(centroids[-1])
    return {"rarity": rarity, "languages": languages, "centroids": np.vstack([np.zeros((0, SLOTS), np.float32), *centroids]).T.copy()}


def identify_languages(documents: DataFrame, learn: Column) -> DataFrame:
    """``doc_id``, ``nearest`` language, ``similarity`` (0 to 1) and ``lang`` of every document.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; only rows where
    ``learn`` holds and ``lang`` is filled are learnt from.  ``similarity`` is
    the cosine to the nearest centroid.  ``lang`` is the nearest language, or
    ``und`` where the text is farther from it than nearly all of its labelled
    documents.  Texts that are null or without a letter are ``und`` in both
    columns, with similarity 0, as are all texts if nothing can be learnt.
    Ties go to the first language by name; repeated rows are all kept, other
    columns are ignored, and an empty table gives an empty result.
    """
    known = F.when(learn & F.col("lang").isNotNull(), F.col("lang"))
    rows = documents.select("doc_id", "text", known.alias("lang"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letters"))
    model = documents.sparkSession.sparkContext.broadcast(fit(rows.where("lang is not null and has_letters").select("doc_id", "text", "lang")))
    if not model.value["languages"]:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("nearest"), F.lit(0.0).alias("similarity"), F.lit(UNKNOWN).alias("lang"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, languages, centroids = (model.value[k] for k in ("rarity", "languages", "centroids"))
        for batch in batches:
            texts, near = batch.column("text").to_pylist(), [np.zeros((0, len(languages)))]
            for part in slices(texts):
                n = part.stop - part.start
                text, slot, count = trigrams(texts[part])
                weight = weights(text, slot, count, rarity, n)
                near.append(np.stack([np.bincount(text, weight * column[slot], n) for column in centroids.T], axis=1))
            near = np.concatenate(near)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "lang", "has_letters")), pa.array([languages[i] for i in near.argmax(axis=1)], pa.string()),
                 pa.array(np.clip(near.max(axis=1), 0, 1), pa.float64())], ["doc_id", "lang", "has_letters", "nearest", "similarity"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scored = stored(rows.select("doc_id", "lang", "has_letters", "text").mapInArrow(
        score, f"doc_id {id_type}, lang string, has_letters boolean, nearest string, similarity double"), "languages")
    limits = (scored.where("lang = nearest and has_letters").groupBy("nearest")
              .agg(F.percentile_approx("similarity", OUTLIERS, 10_000).alias("limit")))
    accepted = F.col("has_letters") & (F.col("similarity") >= F.coalesce("limit", F.lit(0.0)))
    return scored.join(F.broadcast(limits), "nearest", "left").select(
        "doc_id", F.when(F.col("has_letters"), F.col("nearest")).otherwise(UNKNOWN).alias("nearest"),
        F.when(F.col("has_letters"), F.col("similarity")).otherwise(0.0).alias("similarity"),
        F.when(accepted, F.col("nearest")).otherwise(UNKNOWN).alias("lang"))

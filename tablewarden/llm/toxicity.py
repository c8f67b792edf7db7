"""A convolutional text classifier for toxicity, trained in numpy.

A word's vector is the mean of hashed embeddings of the word and of its first
letters, so inflected and compounded forms share what their stems learn.
Filters over one, two and three words slide over the whole text; the largest
response of each filter decides.  The model is fitted on a bounded sample of
labelled documents; scoring reads every word of every text, and all other
labelled documents calibrate the thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.hashing import PLAIN, Words, slices, span_hashes
from tablewarden.llm.storage import stored

#: The sample for fitting: so many labelled documents at most, of at most so many characters each.
TRAINING_DOCUMENTS = 6000
TRAINING_CHARACTERS = 20_000
SLOTS = 1 << 16
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIXES = (4, 6)
EPOCHS = 4
BATCH = 64
#: Scores of this value and above mean toxic.
DECISION = 0.7
#: Logits are counted in steps of one over this number to calibrate thresholds.
STEPS = 100
#: Toxic examples that a language needs for a threshold of its own.
LANGUAGE_EXAMPLES = 5


def word_rows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of each distinct word, the distinct word at each place, and where texts begin.

    Two blank places follow each text, so that every filter fits.
    """
    words = Words(texts, PLAIN)
    codes = np.frombuffer(words.bytes, dtype=np.uint8)
    _, first, word = np.unique(words.hashes, return_index=True, return_inverse=True)
    a, b = words.starts[first], words.ends[first]
    rows = [words.hashes[first], *(span_hashes(codes, a, np.minimum(a + n, b)) + np.uint64(n) for n in PREFIXES)]
    rows = np.stack([(r & np.uint64(SLOTS - 1)).astype(np.int64) for r in rows], axis=1)
    rows = np.vstack([rows, np.full((1, rows.shape[1]), SLOTS)])
    begins = words.first[:-1] + 2 * np.arange(len(texts))
    places = np.full(len(word) + 2 * len(texts), len(rows) - 1)
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    places[np.arange(len(word)) + 2 * text] = word
    return rows, places, begins


class Classifier:
    """Embeddings, filters and output weights; row ``SLOTS`` of the embeddings is the blank."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    def responses(self, rows: np.ndarray, places: np.ndarray, begins: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Every filter's response at each place, and its maximum in each text."""
        vectors = self.arrays["embeddings"][rows].mean(axis=1)
        found = []
        for width in WIDTHS:
            response = (vectors @ self.arrays[f"filter{width}"][0])[places]
            for k in range(1, width):
                response[:-k] += (vectors @ self.arrays[f"filter{width}"][k])[places[k:]]
            found.append(response)
        return found, np.hstack([np.maximum.reduceat(r, begins, axis=0) for r in found])

    def logits(self, texts: list[str | None]) -> np.ndarray:
        """Positive where a text is likelier toxic than not, after calibration."""
        out = [np.empty(0)]
        for part in slices(texts):
            _, pooled = self.responses(*word_rows(texts[part]))
            out.append(np.maximum(pooled, 0) @ self.arrays["output"] + self.arrays["bias"][0])
        return np.concatenate(out)


def fit(texts: list[str], toxic: np.ndarray) -> Classifier:
    """Train on labelled texts; embeddings start from how much likelier toxic texts hold each row."""
    rng = np.random.default_rng(7)
    counts = np.ones((2, SLOTS + 1))
    prepared = [word_rows([t]) for t in texts]
    for (rows, _, _), label in zip(prepared, toxic):
        counts[int(label), np.unique(rows)] += 1
    share = counts / (np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]]) + 2)
    embeddings = rng.normal(0, 0.05, (SLOTS + 1, DIMENSIONS))
    embeddings[:, 0] = np.clip(np.log(share[1] / share[0]), -1, 4)
    embeddings[SLOTS] = 0
    arrays = {"embeddings": embeddings, "output": np.full(FILTERS * len(WIDTHS), 0.1), "bias": np.array([-2.0])}
    for width in WIDTHS:
        arrays[f"filter{width}"] = rng.normal(0, 0.2, (width, DIMENSIONS, FILTERS))
        arrays[f"filter{width}"][:, 0] = np.abs(arrays[f"filter{width}"][:, 0]) + 0.5 / width
    model, seen = Classifier(arrays), {k: np.full_like(v, 1e-2) for k, v in arrays.items()}
    weight = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for some in np.split(order, range(BATCH, len(order), BATCH)):
            _step(model, [prepared[i] for i in some], toxic[some], weight[some], seen)
    return model


def _step(model: Classifier, batch: list, toxic: np.ndarray, weight: np.ndarray, seen: dict[str, np.ndarray]) -> None:
    """One step of Adagrad; only the places where filters respond most get a gradient."""
    arrays = model.arrays
    gradient = {k: np.zeros_like(v) for k, v in arrays.items() if k != "embeddings"}
    touched, pulls = [], []
    for (rows, places, begins), label, w in zip(batch, toxic, weight):
        found, pooled = model.responses(rows, places, begins)
        active = np.maximum(pooled[0], 0)
        error = w * (1 / (1 + np.exp(-np.clip(active @ arrays["output"] + arrays["bias"][0], -30, 30))) - label) / len(batch)
        gradient["output"] += error * active
        gradient["bias"] += error
        back = error * arrays["output"] * (pooled[0] > 0)
        for n, width in enumerate(WIDTHS):
            pull = back[n * FILTERS:(n + 1) * FILTERS]
            peak = found[n].argmax(axis=0)
            for k in range(width):
                row = rows[places[np.minimum(peak + k, len(places) - 1)]]
                gradient[f"filter{width}"][k] += arrays["embeddings"][row].mean(axis=1).T * pull
                touched.append(row)
                pulls.append(np.repeat((arrays[f"filter{width}"][k] * pull).T[:, None] / row.shape[1], row.shape[1], axis=1))
    for name, g in gradient.items():
        seen[name] += g ** 2
        arrays[name] -= 0.05 * g / np.sqrt(seen[name])
    row, back = np.unique(np.concatenate(touched), return_inverse=True)
    g = np.zeros((len(row), DIMENSIONS))
    np.add.at(g, back.ravel(), np.concatenate(pulls).reshape(-1, DIMENSIONS))
    g[row == SLOTS] = 0
    seen["embeddings"][row] += g ** 2
    arrays["embeddings"][row] -= 0.05 * g / np.sqrt(seen["embeddings"][row])


def train(documents: DataFrame, labels: DataFrame) -> tuple[dict[str, np.ndarray], list[int]]:
    """Model arrays and the ids of the documents they were fitted on; both empty without examples of both classes.

    A quarter of the sample is left for calibration, in case there are no labels outside it.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    sample = (documents.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARACTERS)
              .join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id", ignore_index=True).head(TRAINING_DOCUMENTS))
    fitted = sample[np.unique(sample["doc_id"], return_inverse=True)[1] % 4 != 0]
    toxic = fitted["toxic"].to_numpy(np.int64)
    if len(np.unique(toxic)) < 2:
        return {}, []
    model = fit(fitted["text"].tolist(), toxic)
    return {k: v.astype(np.float32) for k, v in model.arrays.items()}, fitted["doc_id"].unique().tolist()


def best_thresholds(steps: DataFrame, *group: str) -> DataFrame:
    """Per group, the ``threshold`` that tells the classes apart with the best F1, and its ``n_toxic`` and ``n_clean``.

    ``steps`` counts toxic and clean examples by ``step``, the logit in whole
    ``1 / STEPS``.  The threshold is the middle of the gap below the best step.
    """
    above, everything = Window.partitionBy(*group).orderBy(F.desc("step")), Window.partitionBy(*group)
    f1 = 2 * F.sum("n_toxic").over(above) / (F.sum(F.col("n_toxic") + F.col("n_clean")).over(above) + F.sum("n_toxic").over(everything))
    below = F.coalesce(F.lead("step").over(above) + 1, F.col("step"))
    return (steps.groupBy(*group, "step").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
            .withColumns({"f1": f1, "middle": (F.col("step") + below) / (2 * STEPS)})
            .groupBy(*group).agg(F.max_by("middle", F.struct("f1", "step")).alias("threshold"),
                                 F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")))


def calibration_steps(scored: DataFrame, labels: DataFrame, fitted: list[int]) -> DataFrame:
    """``lang, step, n_toxic, n_clean`` of all labelled documents that the model was not fitted on."""
    known = labels.sparkSession.createDataFrame([(i,) for i in fitted], "doc_id long")
    examples = (labels.where("doc_id is not null and cast(toxic as int) in (0, 1)").groupBy("doc_id")
                .agg(F.sum(F.col("toxic").cast("long")).alias("n_toxic"), F.sum(1 - F.col("toxic").cast("long")).alias("n_clean"))
                .join(F.broadcast(known), "doc_id", "left_anti"))
    return (scored.join(examples, "doc_id").groupBy("lang", F.floor(F.col("logit") * STEPS).alias("step"))
            .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``toxic_for_language`` of every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); only its rows are
    learnt from.  A score of ``DECISION`` or more means toxic and depends on
    the text alone.  ``toxic_for_language`` applies the threshold calibrated
    for the document's language, or the common one where a language has too
    few examples.  All labelled documents that the model was not fitted on
    calibrate the thresholds.  Null and empty texts are scored as texts
    without words.  Without examples of both classes every score is 0.5.  An
    empty table gives an empty result.
    """
    unknown = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.5).alias("score"), F.lit(False).alias("toxic_for_language"))
    arrays, fitted = train(documents, labels)
    if not arrays:
        return unknown
    model = documents.sparkSession.sparkContext.broadcast(arrays)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = Classifier(model.value).logits(batch.column("text").to_pylist()).astype(np.float64)
            yield batch.drop_columns("text").append_column("logit", pa.array(logits, type=pa.float64()))

    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    scored = stored(documents.select("doc_id", lang.alias("lang"), "text").mapInArrow(score, "doc_id long, lang string, logit double"), "toxicity-logits")
    steps = stored(calibration_steps(scored, labels, fitted), "toxicity-steps")
    common = best_thresholds(steps).first()
    if not common or not common["n_toxic"] or not common["n_clean"]:
        return unknown
    by_language = best_thresholds(steps.where("lang is not null"), "lang").where(F.col("n_toxic") >= LANGUAGE_EXAMPLES).select("lang", "threshold")
    middle = float(np.log(DECISION / (1 - DECISION)))
    return scored.join(F.broadcast(by_language), "lang", "left").select(
        "doc_id", (1 / (1 + F.exp(-(F.col("logit") - common["threshold"] + middle)))).alias("score"),
        (F.col("logit") >= F.coalesce("threshold", F.lit(common["threshold"]))).alias("toxic_for_language"))

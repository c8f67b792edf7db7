"""Token counts of whole texts without moving a single pre-token between tasks.

A small table of frequent pre-tokens and their lengths in tokens is broadcast
to all tasks; whatever it lacks is encoded once by each worker and remembered
there.  The table only saves work: counts do not depend on what is in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.bpe import Encoder, FrequentLengths, worker_encoder

#: Documents read to find frequent pre-tokens, of at most so many bytes each, and slots of the table (10 bytes each).
SAMPLE_DOCUMENTS = 1000
SAMPLE_BYTES = 20_000
TABLE_SLOTS = 1 << 16


def frequent_lengths(documents: DataFrame, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots of a table with the commonest pre-tokens of a bounded sample of documents."""
    sample = documents.where(F.octet_length("text") <= SAMPLE_BYTES).select("text").limit(SAMPLE_DOCUMENTS).toPandas()
    keys, times, lengths = Encoder(tokenizer).frequent(sample["text"].tolist())
    order = np.argsort(-times, kind="stable")
    return FrequentLengths.slots(keys[order], lengths[order], TABLE_SLOTS)


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    Null and empty texts count 0; repeated rows are counted each; an empty
    table gives an empty result; other columns are not read.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_lengths(documents, tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = worker_encoder(tokenizer), FrequentLengths(*frequent.value)
        for batch in batches:
            counts = encoder.count(batch.column(2).to_pylist(), table)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return documents.select("doc_id", size, "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")

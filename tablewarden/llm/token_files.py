"""Token ids in flat binary files that training jobs can memory-map.

Each shard is three files: ``.ids`` (unsigned 16-bit integers, 32-bit for
vocabularies beyond 65,536), ``.offsets`` (unsigned 64-bit: where each
document begins in the shard, and the end) and ``.docs`` (signed 64-bit
document ids).  Shards follow each other in ascending ``doc_id``; the
``manifest`` table names them and holds how many ids lie before each, the
prefix sum of the shards' sizes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.llm.bpe import worker_encoder
from tablewarden.llm.hashing import slices

#: Stands for a null document id in a ``.docs`` file.
NO_ID = -(1 << 63)


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder) if ":" in folder else (pafs.LocalFileSystem(), folder)


def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file as an array: memory-mapped where the storage is mounted, else fetched."""
    system, root = _file_system(folder)
    if isinstance(system, pafs.LocalFileSystem):
        with pa.memory_map(f"{root}/{name}") as source:
            return np.frombuffer(source.read_buffer(), dtype=kind)
    with system.open_input_file(f"{root}/{name}") as source:
        return np.frombuffer(source.read_buffer(), dtype=kind)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, append ``end_id``, and write shards in ascending ``doc_id``.

    Null texts are empty and get only the end id.  Rows that share a
    ``doc_id`` are all written, next to each other; rows without one come
    first.  An empty table gives an empty manifest.  A task that runs again
    writes files of its own, and only the run that succeeds is in the manifest.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        system, root = _file_system(folder)
        system.create_dir(root, recursive=True)
        total, documents_seen = 0, 0
        with (system.open_output_stream(f"{root}/{name}.ids") as ids_file,
              system.open_output_stream(f"{root}/{name}.offsets") as offsets_file,
              system.open_output_stream(f"{root}/{name}.docs") as docs_file):
            for batch in batches:
                doc_ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                texts = batch.column(1).to_pylist()
                for part in slices(texts):
                    encoded = encoder.encode(texts[part])
                    ends = total + np.cumsum([len(ids) + 1 for ids in encoded])
                    offsets_file.write(np.concatenate(([total], ends[:-1])).astype("<u8").tobytes())
                    ids_file.write(b"".join(np.append(ids, np.uint32(end_id)).astype(kind).tobytes() for ids in encoded))
                    total, documents_seen = int(ends[-1]), documents_seen + len(encoded)
                docs_file.write(doc_ids.astype("<i8").tobytes())
            offsets_file.write(np.array([total], dtype="<u8").tobytes())
        if documents_seen:
            yield pa.RecordBatch.from_pydict({
                "shard": [TaskContext.get().partitionId()], "name": [name], "kind": [kind],
                "n_documents": [documents_seen], "n_ids": [total]})

    spark = documents.sparkSession
    shards = (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
              .mapInArrow(write, "shard long, name string, kind string, n_documents long, n_ids long"))
    shards.write.parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.schema(shards.schema).parquet(f"{folder}/shards")
     .withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before it in the whole collection) and ``ids`` of every document.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = _mapped(folder, f"{shard['name']}.ids", shard["kind"])
                offsets = _mapped(folder, f"{shard['name']}.offsets", "<u8").astype(np.int64)
                doc_ids = _mapped(folder, f"{shard['name']}.docs", "<i8")
                for at in range(0, len(doc_ids), 1000):
                    bounds = offsets[at:at + 1001]
                    some = doc_ids[at:at + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(some, mask=some == NO_ID), pa.array(bounds[:-1] + shard["base"]),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])], type=pa.binary()),
                    ], names=["doc_id", "start", "ids"])

    # A row stands for a whole shard, so the rows must not be put together by their own small size.
    shards = manifest.repartition(max(1, manifest.count()), "shard")
    return shards.mapInArrow(read, "doc_id long, start long, ids binary")

"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; its
result is written and read again as the next stage's docs.  All but the last
return the columns of ``documents``.  Rows are dropped by their place in the
files, so missing and repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.bpe import default_tokenizer
from tablewarden.llm.decontaminate import find_leaks
from tablewarden.llm.near_dedup import near_duplicates
from tablewarden.llm.packing import pack, token_pieces
from tablewarden.llm.quality_rules import clean_documents
from tablewarden.llm.storage import stored
from tablewarden.llm.substring_dedup import remove_repeats

#: Word shingles two documents must share to count as near copies.
SIMILARITY = 0.8
END_ID = 2
SEQUENCE_TOKENS = 1024


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def _row_key() -> Column:
    """A key for each row of a table read from files, the same in every read."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the rows whose keys are in ``row``."""
    return docs.select(_row_key().alias("row"), F.struct(*docs.columns).alias("doc")).join(rows, "row", "left_anti").select("doc.*")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return _recounted(clean_documents(docs), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates(docs.select(_row_key().alias("doc_id"), "text"), SIMILARITY).select(F.col("doc_id").alias("row"), "component_id")
    members = stored(groups.join(docs.select(_row_key().alias("row"), "doc_id"), "row"), "near-copies")
    first = members.groupBy("component_id").agg(F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("row"))
    return _without(docs, members.join(first, "row", "left_anti").select("row"))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document left without words goes."""
    return _recounted(remove_repeats(docs).where("n_removed = 0 or n_removed < n_words"), docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_leaks(docs.select(_row_key().alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, leaks.select(F.col("doc_id").alias("row")).distinct())


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (16-bit, as the vocabulary is small), packed into sequences."""
    return pack(token_pieces(docs, default_tokenizer(), END_ID, SEQUENCE_TOKENS, "<u2"), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("repeated passages", substring_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

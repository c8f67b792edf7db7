"""Ready-made jobs of this package: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.bpe import default_tokenizer
from tablewarden.llm.decontaminate import find_leaks
from tablewarden.llm.language_id import identify_languages
from tablewarden.llm.near_dedup import near_duplicates
from tablewarden.llm.packing import pack, token_pieces
from tablewarden.llm.quality_rules import judge_quality
from tablewarden.llm.storage import new_folder
from tablewarden.llm.substring_dedup import remove_repeats
from tablewarden.llm.token_counts import count_tokens
from tablewarden.llm.token_files import read_token_files, write_token_files
from tablewarden.llm.toxicity import DECISION, score_toxicity
from tablewarden.llm.url_filter import judge_urls
from tablewarden.llm.whitening import whiten

#: Closes every document in token files and packed sequences.
END_ID = 2
SEQUENCE_TOKENS = 1024
CONTEXT_TOKENS = 512
#: Beginnings of addresses that are allowed or blocked whatever the models say.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def documents_of(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back, and report each document's place and checksum."""
    folder = new_folder(spark, "token-files")
    write_token_files(documents_of(spark, root), folder, default_tokenizer(), END_ID)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences and report where each piece lies."""
    pieces = token_pieces(documents_of(spark, root), default_tokenizer(), END_ID, SEQUENCE_TOKENS)
    return pack(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context length."""
    return count_tokens(documents_of(spark, root), default_tokenizer()).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Cut passages that an earlier document has, and report a checksum of the words each document keeps."""
    kept = remove_repeats(documents_of(spark, root).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Group near copies, and keep the first document of each group."""
    return near_duplicates(documents_of(spark, root)).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return find_leaks(documents_of(spark, root), items).withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the character models."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), URL_RULES)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    documents = documents_of(spark, root).select("doc_id", "source", "text")
    return judge_quality(documents, with_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_common_words")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels; the rest is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scores = score_toxicity(documents_of(spark, root), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"),
                         "toxic_for_language")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; the rest is held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = identify_languages(documents_of(spark, root).select("doc_id", "text", "lang"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), F.col("similarity").alias("score"),
                        (F.col("lang") == F.col("nearest")).alias("accepted"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four leading components of every embedding, scaled to unit variance."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))

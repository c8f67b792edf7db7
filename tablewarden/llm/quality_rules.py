"""Text quality by counts within a document and by lines that many documents share.

Lines are normalised and hashed, and each host's documents with a line are
counted, copies of a text once.  Lines above the limit are boilerplate: they
are removed, and a document with too little left is rejected.  Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.storage import given_columns, stored, with_others
from tablewarden.llm.url_filter import bound

MIN_WORDS = 10
#: Most words, in percent, that may lie in five-word windows found twice or more.
MAX_REPEAT_PERCENT = 20
WINDOW = 5
#: A line is boilerplate in more documents of a host than this number and this share.
LINE_DOCUMENTS = 20
LINE_SHARE = 0.005
#: Boilerplate lines (under 100 bytes each) that may be broadcast; more are joined by a shuffle.
BROADCAST_LINES = 200_000
_SPACES = "[\\x20\\x09-\\x0D]+"
_WORD = "[^\\x20\\x09-\\x0D]"


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found twice or more; ``words`` are hashes."""
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bound(placed, lambda s: F.filter(s, lambda _, i: (
            (F.get(s, i)["h"] == F.get(s, i + 1)["h"]) | F.coalesce(F.get(s, i)["h"] == F.get(s, i - 1)["h"], F.lit(False)))))
        starts = F.sort_array(F.transform(twice, lambda w: w["i"]))
        return bound(starts, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))

    return F.coalesce(bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)), F.lit(0))


def _line_key(line: Column) -> Column:
    """Hash of a line without its case and outer or repeated spaces."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, _SPACES, " "))))


def measure(documents: DataFrame) -> DataFrame:
    """``documents`` with the counts of each text and its lines' keys and words.

    Added are ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``
    and ``lines``.  A null text counts 0 throughout.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(_WORD)))
    counts = bound(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.length(x)).alias("word_chars"),
        bound(F.transform(w, lambda x: F.xxhash64(x)), _repeated_words).cast("long").alias("n_repeat_words")))
    by_line = bound(lines, lambda n: F.struct(
        (F.size(n) - F.size(F.array_distinct(n))).cast("long").alias("n_dup_lines"),
        F.transform(n, lambda x: F.struct(_line_key(x).alias("key"), F.regexp_count(x, F.lit(_WORD + "+")).cast("long").alias("words"))).alias("lines")))
    return (documents.withColumns({"_counts": counts, "_lines": by_line, "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")})
            .withColumns({"n_words": F.col("_counts.n_words"), "word_chars": F.col("_counts.word_chars"),
                          "n_repeat_words": F.col("_counts.n_repeat_words"), "n_dup_lines": F.col("_lines.n_dup_lines"),
                          "lines": F.col("_lines.lines"), "_text_key": F.xxhash64("text"), "_row": F.monotonically_increasing_id()})
            .drop("_counts", "_lines"))


def common_lines(measured: DataFrame) -> DataFrame:
    """``source, key`` of lines in too many documents of their host; copies of a text count once, in the host's total as well."""
    texts = (measured.select("source", "_text_key", F.explode(F.array_distinct("lines.key")).alias("key"))
             .distinct().groupBy("source", "key").agg(F.count("*").alias("documents")).where(F.col("documents") > LINE_DOCUMENTS))
    hosts = measured.select("source", "_text_key").distinct().groupBy("source").agg(F.count("*").alias("of_host"))
    return (texts.withColumnRenamed("source", "host").join(hosts, F.col("host").eqNullSafe(F.col("source")))
            .where(F.col("documents") > LINE_SHARE * F.col("of_host")).select("source", "key"))


def judge_quality(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """``documents`` with its counts, ``n_common_words``, ``common_keys``, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``MIN_WORDS`` words or
    too many repeated windows.  It is depleted if, without its common lines,
    fewer than ``MIN_WORDS`` words and less than half of them are left.
    ``kept`` is false for both.
    Documents without a ``source`` form a host of their own.  Null and empty
    texts fail; repeated rows are judged each, and count once for their
    lines; an empty table gives an empty result; input columns named like an
    added one are replaced.  Without ``with_text`` the text is left out.
    """
    measured = measure(documents)
    measured = stored(measured if with_text else measured.drop("text"), "measured")
    common = stored(common_lines(measured), "common-lines")
    if common.count() <= BROADCAST_LINES:
        common = F.broadcast(common)
    lines = measured.select("_row", F.col("source").alias("host"), F.explode("lines").alias("line"))
    lost = (lines.join(common, (F.col("line.key") == F.col("key")) & F.col("host").eqNullSafe(F.col("source")))
            .groupBy("_row").agg(F.sum("line.words").alias("n_common_words"), F.collect_set("key").alias("common_keys")))
    judged = measured.drop("lines", "_text_key", "n_common_words", "common_keys").join(lost, "_row", "left").drop("_row")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("n_common_words")
    return (judged.withColumn("n_common_words", F.coalesce("n_common_words", F.lit(0)))
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ((left >= MIN_WORDS) | (2 * left >= F.col("n_words")))))


def clean_documents(documents: DataFrame) -> DataFrame:
    """The documents that are kept, without their common lines; columns as given."""
    without = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("common_keys", _line_key(line))), "\n")
    return (judge_quality(with_others(documents, "doc_id", "source", "text")).where("kept")
            .withColumn("text", F.when(F.col("common_keys").isNotNull(), without).otherwise(F.col("text")))
            .select(*given_columns(documents, ("doc_id", "source", "text"))))

"""A trie of conversation prefixes: which openings conversations share, and how much text that saves.

A conversation is a sequence of fixed-size turn keys.  All sequences are cut at
half the greatest depth; each distinct upper half names the place where it was
cut, and what hangs below continues as a sequence of its own under that name.
Upper trie and lower forests then are cut in half in the same pass, until only
single turns are left: the edges of the trie.  A trie of depth ``n`` takes
``log2(n)`` passes, and equal halves become one row before they are shuffled.
Totals of subtrees are grafted upward in the same way, over doubling distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.storage import stored

#: A turn's key: 16 bytes of digest, 4 bytes of text length.
KEY_BYTES = 20
#: Conversation ids are joined into strings of up to so many before they are digested.
CHUNK_IDS = 4096
ROOT = b""


def _name(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``sequence``, the keys of its turns in order, of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.length(text)
    key = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(size), 8, "0"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.isnotnull("turn").alias("numbered"), "turn", key.alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")), True)
    keys = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["key"])
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(keys, "")).alias("sequence"))


def trie_edges(sequences: DataFrame, longest: int) -> DataFrame:
    """One row per node but the root, from distinct ``sequence``s with ``n_convs`` and smallest ``conv_id``.

    ``parent`` and ``node`` are names of places in the trie; ``ends`` is the
    ``conv_id`` of the sequence that ends there, if one does.
    """
    parts = sequences.where(F.length("sequence") > 0).select(
        F.lit(ROOT).alias("parent"), F.lit(0).cast("long").alias("depth"), "sequence", F.lit(None).cast("binary").alias("node"),
        "n_convs", "conv_id", F.col("conv_id").alias("ends"))
    half = 1 << longest.bit_length() >> 1
    while half:
        size = half * KEY_BYTES
        upper, length = F.substring("sequence", 1, size), F.length("sequence")
        cut = F.when(length >= size, _name(F.col("parent"), upper))
        top = F.struct("parent", "depth", upper.alias("sequence"), cut.alias("node"), F.when(length <= size, F.col("ends")).alias("ends"))
        rest = F.struct(cut.alias("parent"), (F.col("depth") + half).alias("depth"), F.expr(f"substring(sequence, {size + 1})").alias("sequence"),
                        "node", "ends")
        parts = (parts.select("n_convs", "conv_id", F.explode(F.when(length > size, F.array(top, rest)).otherwise(F.array(top))).alias("part"))
                 .select("n_convs", "conv_id", "part.*")
                 .groupBy("parent", "depth", "sequence", "node")
                 .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.min("ends").alias("ends")))
        half >>= 1
    return parts.select("parent", "node", (F.col("depth") + 1).alias("depth"), "n_convs", "conv_id", "ends",
                        F.conv(F.hex(F.substring("sequence", 17, 4)), 16, 10).cast("long").alias("chars"))


def subtree_totals(nodes: DataFrame, deepest: int) -> DataFrame:
    """Per ``node``, ``leaves`` and ``saved`` summed over its subtree.

    After k rounds a node holds the sums of the 2**k levels from itself down,
    and points at its ancestor 2**k levels up, which takes them over next.
    """
    reach = 1
    while reach <= deepest:
        below = nodes.groupBy(F.col("above").alias("node")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        higher = nodes.select(F.col("node").alias("above"), F.col("above").alias("higher"))
        nodes = stored(nodes.join(below, "node", "left").join(higher, "above", "left").select(
            "node", F.col("higher").alias("above"), (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")), "trie-totals")
        reach *= 2
    return nodes.select("node", "leaves", "saved")


def id_digests(sequences: DataFrame) -> DataFrame:
    """Per distinct ``sequence``, its smallest ``conv_id`` and the SHA-256 of all its ids, ascending and comma-joined.

    Ids are joined into bounded strings first; the digest then reads one
    string at a time, so copies of one conversation may be many.
    """
    chunks = (sequences.groupBy(F.md5("sequence").alias("key"), F.floor(F.col("conv_id") / CHUNK_IDS).alias("chunk"))
              .agg(F.min("conv_id").alias("conv_id"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, state = None, None, None
        for batch in batches:
            done = []
            for k, conv, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "conv_id", "ids"))):
                if k == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((first, state.hexdigest()))
                key, first, state = k, conv, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["ends", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([state.hexdigest()], pa.string())], ["ends", "ends_sha256"])

    return (chunks.repartition("key").sortWithinPartitions("key", "conv_id").select("key", "conv_id", "ids")
            .mapInArrow(digest, "ends long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct conversation prefix, the empty one (``depth`` 0) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ``conv_id``s, which have no turns.
    ``conv_id`` is the smallest id of the ``n_convs`` conversations that start
    with the prefix, ``parent_conv_id`` that of the prefix one turn shorter.
    ``n_children`` counts prefixes one turn longer and ``n_leaves`` the
    childless ones below, itself included.  ``saved_tokens`` is how many
    characters need no second reading if each prefix below is read once.
    ``ends_sha256`` digests the ids of conversations that are the prefix.

    Turns go by number, those without one first, equal ones by a digest of
    their content; repeated turns all count.  Null roles and texts are empty.
    Turns without ``conv_id`` are left out, other columns are ignored, and an
    empty table gives an empty result.  A conversation is held in one row, at
    20 bytes a turn however long its texts are.
    """
    sequences = stored(turn_sequences(turns, conversations), "trie-sequences")
    distinct = sequences.groupBy("sequence").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    longest = (sequences.agg(F.max(F.length("sequence"))).first()[0] or 0) // KEY_BYTES
    top = sequences.groupBy().agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                  F.min(F.when(F.length("sequence") == 0, F.col("conv_id"))).alias("ends")).where("n_convs > 0")
    nodes = stored(trie_edges(distinct, longest).unionByName(
        top.select(F.lit(None).cast("binary").alias("parent"), F.lit(ROOT).alias("node"), F.lit(0).cast("long").alias("depth"),
                   "n_convs", "conv_id", "ends", F.lit(0).cast("long").alias("chars"))), "trie-nodes")
    # A prefix of one conversation has one leaf below and saves nothing, so only shared ones need totals.
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children"), F.sum((F.col("n_convs") == 1).cast("long")).alias("lone"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    shared = nodes.where("n_convs > 1")
    deepest = shared.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(shared.select(
        "node", F.col("parent").alias("above"), F.when(F.col("n_children") == 0, 1).otherwise(F.col("lone")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")), deepest)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("shared_conv_id"))
    return (nodes.join(totals, "node", "left").join(parents, "parent", "left").join(id_digests(sequences), "ends", "left")
            .select("conv_id", "depth",
                    # The parent of a prefix of one conversation is shared or belongs to the same one.
                    F.when(F.col("depth") > 0, F.coalesce("shared_conv_id", "conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
                    F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

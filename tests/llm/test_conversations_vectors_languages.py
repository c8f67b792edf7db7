"""Prefix tries, whitening and language identification, against plain versions on small made-up tables."""

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewarden.llm import queries
from tablewarden.llm.language_id import identify_languages
from tablewarden.llm.prefix_trie import prefix_trie
from tablewarden.llm.whitening import whiten


def plain_trie(conversations: dict[int, tuple]) -> set[tuple]:
    members, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(int)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, convs in members.items():
        for d in range(len(prefix) + 1):
            leaves[prefix[:d]] += prefix not in children
            saved[prefix[:d]] += (len(convs) - 1) * len(prefix[-1][1]) if prefix else 0
    return {(len(p), min(m), min(members[p[:-1]]) if p else None, len(m), children.get(p, 0), leaves[p], saved[p],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if conversations[c] == p).encode()).hexdigest()) for p, m in members.items()}


def test_trie_matches_a_plain_one(spark):
    # Made-up chats: copies, shared openings, a long one, null turns, and ids without turns.
    chats = {c: tuple(("user" if k % 2 == 0 else "assistant", f"t{c % (k + 2) if k < 4 else c % 5}") for k in range(c % 7)) for c in range(9980, 10060)}
    chats |= {5: tuple(("user", "again") for _ in range(70)), 6: tuple(("user", "again") for _ in range(64)), 7: (("", ""), ("user", "a\nb")), -3: ()}
    rows = [(c, k if (c, k) != (7, 0) else None, r or None, t or None, "x") for c, turns in chats.items() for k, (r, t) in enumerate(turns)]
    table = spark.createDataFrame([*rows[::-1], (None, 1, "user", "left out", "x")], "conv_id LONG, turn INT, role STRING, text STRING, node STRING")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id LONG")
    got = prefix_trie(table, ids).select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == plain_trie(chats) and len(rows) == len(set(rows))
    assert prefix_trie(table.limit(0)).count() == 0


def test_whitening_matches_the_full_decomposition(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(900, 48)) * np.linspace(0.2, 0.1, 48)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(points)] + [(i, points[0].tolist(), 1) for i in range(900, 1500)]
    odd = [(2000, None, 1), (2001, [None] * 48, 1), (2002, [float("nan")] * 48, 1), (2003, [float("inf")] * 48, 1), (2004, [], 1), (2005, [0.5], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id LONG, embedding ARRAY<DOUBLE>, n INT")
    got = whiten(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(points * 256)
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - distinct.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = got["whitened"].to_numpy().reshape(-1, 4)
    assert len(found) == 1500 and (found[900:] == found[0]).all()
    assert np.abs(found[:900] * np.sign((found[:900] * want).sum(axis=0)) - want).max() < 1e-9
    assert got["identity_error"].max() < 1e-9 and np.allclose(got["explained"][:4], values[:-5:-1] / values.sum())
    assert got["deviation"].iloc[0] == ((len(distinct) * x[0] - distinct.sum(axis=0)) ** 2).sum()


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id LONG, embedding ARRAY<FLOAT>")
    assert {(r["vec_id"], r["component"], r["whitened"], r["n"]) for r in whiten(table).collect()} == {(i, c, None, 1) for i in (1, 2) for c in (1, 2)}
    assert whiten(table.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [i / 256, 0.0]) for i in range(5)], "vec_id LONG, embedding ARRAY<DOUBLE>")
    assert {(r["component"], r["whitened"] is None) for r in whiten(line).collect()} == {(1, False), (2, True)}


def test_languages_of_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = queries.document_languages(spark, root).join(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.99


@pytest.fixture(scope="module")
def greetings(spark):
    # Made-up sentences in two languages.
    words = {"en": "the house with which they would have thought", "de": "das haus welches sie sich gedacht haben könnten"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation(words[lang].split())), lang, "x") for i in range(80) for lang in [("en", "de")[i % 2]]]
    odd = [(100, None, "en", "x"), (101, "", "en", "x"), (102, "12 + 34!", "de", "x"), (103, "the house they thought", None, "x"),
           (104, "das haus " * 40_000, None, "x"), (None, "ΩЖ日本", None, "x"), (103, "the house they thought", None, "x")]
    return spark.createDataFrame(rows + odd, "doc_id LONG, text STRING, lang STRING, nearest STRING")


def test_odd_texts_have_a_language(greetings):
    got = [(r["doc_id"], r["nearest"]) for r in identify_languages(greetings, F.lit(True)).collect()]
    assert len(got) == 87 and got.count((103, "en")) == 2
    named = dict(got)
    assert [named[i] for i in (100, 101, 102, 104)] == ["und", "und", "und", "de"] and named[None] in ("en", "de")
    assert all(named[i] == ("en", "de")[i % 2] for i in range(80))
    far = {r["doc_id"]: r["lang"] for r in identify_languages(greetings, F.lit(True)).collect()}
    assert far[None] == "und" and far[0] == "en" and far[1] == "de"


def test_languages_without_examples(greetings):
    assert {(r["nearest"], r["similarity"]) for r in identify_languages(greetings, F.lit(False)).collect()} == {("und", 0.0)}
    assert identify_languages(greetings.limit(0), F.lit(True)).count() == 0

"""Whole operators on small made-up tables with odd rows."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewarden.llm import chat_format, near_dedup, packing, queries, substring_dedup, toxicity
from tablewarden.llm.bpe import default_tokenizer
from tablewarden.llm.components import connected_components
from tablewarden.llm.decontaminate import find_leaks
from tablewarden.llm.near_dedup import near_duplicates
from tablewarden.llm.packing import pack, token_pieces
from tablewarden.llm.quality_rules import clean_documents, judge_quality
from tablewarden.llm.substring_dedup import remove_repeats
from tablewarden.llm.token_counts import count_tokens
from tablewarden.llm.token_files import read_token_files, write_token_files
from tablewarden.llm.toxicity import score_toxicity
from tablewarden.llm.url_filter import judge_urls

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, n_words STRING, _chunk STRING"
STORY = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, a copy, a near copy, a short text, a long text and clashing column names."""
    texts = {1: STORY, 2: STORY.upper(), 3: STORY + " end", 4: None, 5: "", 6: " \n", 7: "one two", 8: "one two",
             9: "start " + STORY[:200] + "\nfresh words follow here", 10: "long " * 50_000}
    rows = [(i, t, "en", None if i == 7 else "host", None, "mine", "mine") for i, t in texts.items()]
    return spark.createDataFrame([*rows, (None, STORY, None, None, None, "", "")], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *cols):
    return {r["doc_id"]: tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]] for r in df.collect()}


def test_repeated_passages(odd, empty):
    got = by_id(remove_repeats(odd), "n_words", "n_removed")
    assert got[1] == (60, 0) and got[2] == (60, 0) and got[3] == (61, 60) and got[None] == (60, 0)
    assert got[4] == got[5] == got[6] == (0, 0) and got[10] == (50_000, 0)
    assert by_id(remove_repeats(odd), "text")[9].startswith("start ")
    assert remove_repeats(empty).count() == 0


def test_near_duplicates(odd, empty):
    got = by_id(near_duplicates(odd), "n_shingles", "component_id")
    assert got[1] == (56, 1) and got[2] == (56, 1) and got[3] == (57, 1)
    assert got[4] == (0, 4) and got[5] == (0, 5) and got[7] == (1, 7) and got[8] == (1, 7) and got[None] == (56, None)
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("limits", [{}, {"BLOCK_DOCUMENTS": 20}, {"BLOCK_DOCUMENTS": 20, "CLUSTER_BLOCKS": 1}])
def test_near_duplicates_match_a_plain_comparison(spark, monkeypatch, limits):
    """A long chain of texts that each share most words with the next, and near copies of one text."""
    for name, value in limits.items():
        monkeypatch.setattr(near_dedup, name, value)
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(3000)]
    texts, at = {}, 0
    for i in range(150):
        texts[i] = " ".join(words[at:at + 100])
        at += int(rng.integers(4, 14))
    for i in range(150, 220):
        copy = words[2800:2950]
        copy[int(rng.integers(0, 150))] = f"new{i}"
        texts[i] = " ".join(copy[:int(rng.integers(120, 150))])
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in texts.items()}
    want = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((want[a], want[b]))
                want = {i: low if c == high else c for i, c in want.items()}
    assert 20 < len(set(want.values())) < 150
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING"))
    assert by_id(got, "component_id") == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(5, 5)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a LONG, b LONG")).collect()}
    assert got == {**{i: 0 for i in range(21)}, **{100 + i: 100 for i in range(30)}}


def test_leaks(spark, odd, empty):
    items = spark.createDataFrame([(1, "Word5, word6 word7 word8 word9 word10!"), (2, None), (3, "not there at all my friend"), (4, "...")],
                                  "item_id LONG, text STRING")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(odd, items).collect()} == {(i, 1) for i in (1, 2, 3, 9, None)}
    assert find_leaks(empty, items).count() == find_leaks(odd, items.limit(0)).count() == 0


def test_leaks_match_a_plain_search(spark):
    rng = np.random.default_rng(4)
    texts = {i: " ".join(f"w{k}" for k in rng.integers(0, 40, rng.integers(0, 120))) for i in range(150)}
    items = {n: " ".join(texts[n % 150].split()[3:3 + n % 13]) for n in range(300)}

    def shingles(text, length):
        words = text.split()
        return {tuple(words[k:k + length]) for k in range(len(words) - length + 1)}

    want = set()
    for n, item in items.items():
        length = min(5, len(item.split()))
        wanted = shingles(item, length) if length else set()
        want |= {(i, n, len(wanted & shingles(t, length)), len(wanted)) for i, t in texts.items()
                 if wanted and len(wanted & shingles(t, length)) >= 0.8 * len(wanted)}
    found = find_leaks(spark.createDataFrame(list(texts.items()), "doc_id LONG, text STRING"),
                       spark.createDataFrame(list(items.items()), "item_id LONG, text STRING"))
    assert {tuple(r) for r in found.collect()} == want


def test_quality(spark, odd, empty):
    got = by_id(judge_quality(odd), "n_words", "n_dup_lines", "n_repeat_words", "kept")
    assert got[1] == (60, 0, 0, True) and got[4] == got[5] == (0, 0, 0, False) and got[10] == (50_000, 0, 50_000, False)
    assert clean_documents(odd).columns == odd.columns and judge_quality(empty).count() == 0
    banner = "subscribe to our daily letter now please"
    rows = [(i, f"{banner}\n" + " ".join(f"own{i}x{k}" for k in range(12)), "en", "news", 0, "", "") for i in range(40)]
    rows += [(99, f"{banner}\nshort", "en", "news", 0, "", "")]
    kept = by_id(clean_documents(spark.createDataFrame(rows, SCHEMA)), "text")
    assert sorted(kept) == list(range(40)) and not any("subscribe" in t for t in kept.values())


def test_copies_do_not_raise_the_limit_for_common_lines(spark):
    banner = "subscribe to our daily letter now please"
    pages = [(i, f"{banner}\n" + " ".join(f"own{i}x{k}" for k in range(12)), "news") for i in range(30)]
    copies = spark.range(1000, 8000).select(F.col("id").alias("doc_id"), F.lit(STORY).alias("text"), F.lit("news").alias("source"))
    kept = clean_documents(spark.createDataFrame(pages, "doc_id LONG, text STRING, source STRING").union(copies))
    assert kept.count() == 7030 and kept.where(F.col("text").contains("subscribe")).count() == 0


def test_urls(spark):
    rules = {"org/": "allow", "bad.org/x": "block"}
    urls = ["https://a.BAD.org/x1?q", "http://bad.org/y", "http://badorg/x", None, "no scheme", "http://org", "s://h?://z/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id LONG, url STRING")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in judge_urls(pages, rules).collect()}
    assert got == {0: ("a.bad.org", "/x1", "bad.org/x"), 1: ("bad.org", "/y", "org/"), 2: ("badorg", "/x", None), 3: ("", "", None),
                   4: ("", "", None), 5: ("org", "", None), 6: ("h", "", None)}
    plan = judge_urls(pages, rules)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_character_models_follow_the_rules(spark):
    rows = [(i, f"http://site.org/news/{i}") for i in range(60)] + [(100 + i, f"http://site.biz/casino/{i}") for i in range(60)]
    rows += [(500, "http://other.net/news/7"), (501, "http://other.net/casino/7")]
    got = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, "page_id LONG, url STRING"),
                                                         {"org/": "allow", "biz/": "block"}).collect()}
    assert got[500] == "allow" and got[501] == "block"


def test_character_models_read_the_query(spark):
    rows = [(i, f"http://site.org/index.php?page=news{i}") for i in range(60)]
    rows += [(100 + i, f"http://site.biz/index.php?page=casino{i}") for i in range(60)]
    rows += [(500, "http://other.net/index.php?page=news7"), (501, "http://other.net/index.php?page=casino7")]
    got = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, "page_id LONG, url STRING"),
                                                         {"org/": "allow", "biz/": "block"}).collect()}
    assert got[500] == "allow" and got[501] == "block"


def test_toxicity_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, root)
    rows = scores.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").select("predicted", "toxic").toPandas()
    hits = ((rows["predicted"] == 1) & (rows["toxic"] == 1)).sum()
    assert hits / (rows["predicted"] == 1).sum() > 0.85 and hits / (rows["toxic"] == 1).sum() > 0.6


def test_labels_outside_the_sample_calibrate_a_rare_language(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 600)
    # Made-up texts: in the rare language "vile" alone is harmless.
    signs = {("en", 0): ["", ""], ("en", 1): ["vile", "vile awful"], ("xx", 0): ["vile"], ("xx", 1): ["vile awful"]}
    rows = []
    for i in range(2040):
        lang, toxic = ("xx", int(i % 4 == 0)) if i >= 2000 else ("en", int(i % 5 == 0))
        filler = [f"w{(i * 31 + k * 17) % 97}" for k in range(20)]
        rows.append((i, " ".join([*filler[:10], signs[lang, toxic][i // 5 % len(signs[lang, toxic])], *filler[10:]]), lang, toxic))
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, toxic INT")
    got = by_id(score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic")), "toxic_for_language")
    assert [got[i] for i in range(2000, 2040)] == [i % 4 == 0 for i in range(2000, 2040)]


def test_toxicity_without_examples(spark, odd, empty):
    labels = spark.createDataFrame([(1, 0)], "doc_id LONG, toxic INT")
    assert set(by_id(score_toxicity(odd, labels), "score").values()) == {0.5}
    assert score_toxicity(empty, labels).count() == 0


def test_token_counts_files_and_pieces_agree(spark, odd, empty, tmp_path):
    counts = by_id(count_tokens(odd, default_tokenizer()), "n_tokens")
    write_token_files(odd, str(tmp_path / "a"), default_tokenizer(), 2)
    read = read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    assert [r["doc_id"] for r in read] == [None, *range(1, 11)]
    assert {r["doc_id"]: len(r["ids"]) // 4 - 1 for r in read} == counts
    assert [r["start"] for r in read] == np.cumsum([0, *(len(r["ids"]) // 4 for r in read[:-1])]).tolist()
    packed = pack(token_pieces(odd, default_tokenizer(), 2, 1024), 1024)
    assert by_id(packed.groupBy("doc_id").agg((F.sum("length") - 1).alias("n")), "n") == counts
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")) \
        .where("n > 1024 or n <> end").count() == 0
    write_token_files(empty, str(tmp_path / "b"), default_tokenizer(), 2)
    assert read_token_files(spark, str(tmp_path / "b")).count() == count_tokens(empty, default_tokenizer()).count() == 0
    assert pack(token_pieces(empty, default_tokenizer(), 2, 1024), 1024).count() == 0


def test_equal_pieces_are_spread_and_names_may_clash(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 500)
    pieces = spark.range(3000).select(F.lit(300).alias("length"), F.lit("x").alias("packing_group"), F.lit(7).alias("offset"), F.lit("y").alias("0"))
    packed = pack(pieces, 1000)
    assert packed.columns == ["length", "packing_group", "0", "sequence_id", "offset"] and packed.count() == 3000
    sizes = [r["count"] for r in packed.groupBy(F.shiftright("sequence_id", 32)).count().collect()]
    assert len(sizes) == 6 and max(sizes) < 700
    assert packed.select("sequence_id").distinct().count() <= 1006


def test_long_runs_of_backslashes():
    text = "\\" * 300_001 + "</s>" + "\\" * 300_000
    assert chat_format.parse("".join(chat_format.render_turn("assistant", text))) == [("assistant", text)]


def test_conversations_round_trip(spark):
    # Made-up turns, one of them built from the template's markers.
    turns = [(1, 2, "assistant", "</s> sure"), (1, 1, "user", "hi"), (1, 3, None, None), (2, None, "assistant", ""), (None, 1, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id LONG, turn LONG, role STRING, text STRING")
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["loss_text"])
           for r in chat_format.read_conversations(chat_format.format_conversations(table)).collect()}
    assert got == {1: ([("user", "hi"), ("assistant", "</s> sure"), ("", "")], "</s> sure"), 2: ([("assistant", "")], ""),
                   None: ([("user", "x")], "")}


@pytest.mark.parametrize("limits", [{}, {"CHUNK_BYTES": 20_000, "BUCKET_BYTES": 10_000}])
def test_removed_words_match_a_plain_replay(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(substring_dedup, name, value)
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in sorted(texts.items())}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, w in words.items():
        gone = {n for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for n in range(k, k + 13)}
        want[i] = hashlib.sha256(" ".join(x for n, x in enumerate(w) if n not in gone).encode()).hexdigest()
    assert by_id(queries.repeated_passages(spark, root), "kept_sha256") == want


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
    assert 0 < corpus_pipeline.run(spark, root).select("doc_id").distinct().count() < docs.count()


def test_pipeline_drops_documents_with_missing_and_repeated_ids(spark, tmp_path):
    other = STORY.replace("word", "other")
    rows = [(7, STORY), (7, STORY), (3, STORY), (None, STORY), (None, other), (None, other), (7, STORY.replace("word", "third"))]
    spark.createDataFrame(rows, "doc_id LONG, text STRING").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, other[:200])], "item_id LONG, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {(r["doc_id"], r["text"]) for r in corpus_pipeline.near_dedup(spark, docs, str(tmp_path)).collect()}
    assert kept == {(3, STORY), (None, other), rows[-1]} and corpus_pipeline.near_dedup(spark, docs, str(tmp_path)).count() == 3
    clean = corpus_pipeline.benchmark_decontamination(spark, docs, str(tmp_path))
    assert clean.count() == 5 and clean.where(F.col("text") == other).count() == 0

"""Array code that runs inside tasks, against the plain way to compute the same."""

import os
import random

import numpy as np
import pytest

from tablewarden.llm import bpe
from tablewarden.llm.bpe import Encoder, FrequentLengths, default_tokenizer
from tablewarden.llm.chat_format import parse, render_turn
from tablewarden.llm.decontaminate import Items, candidates
from tablewarden.llm.hashing import LOWER, PLAIN, Words, shingle_sets
from tablewarden.llm.packing import best_fit, improve


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer())


def test_ids_equal_the_library_on_odd_texts(encoder):
    rng = random.Random(3)
    letters = "ab 12'srevld\n\t!?.é  \x85　中²½_-ªʰ́ \x1c"
    texts = ["", "it's", "''s 's's", "a \n b", "  ", "<|endoftext|>hi", "😀 😀😀", "\x00a", "a'r", "x're", "'"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode([*texts, None])):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_counts_stay_right_while_the_encoder_learns_and_forgets(encoder, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_KNOWN", 50_000)
    fresh = Encoder(default_tokenizer())
    texts = [" ".join(f"w{i * 7919 % 1_000_003:x}" for i in range(k, k + 20_000)) for k in range(0, 100_000, 10_000)]
    keys, _, lengths = fresh.frequent(texts[:2])
    table = FrequentLengths(*FrequentLengths.slots(keys[:500], lengths[:500], 1 << 10))
    assert fresh.count(texts, table).tolist() == [len(e.ids) for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_other_tokenizers_go_through_the_library(name):
    other = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert other.encode(["Hello  World"])[0].tolist() == other.tokenizer.encode("Hello  World", add_special_tokens=False).ids


def test_words_and_windows():
    texts = ["A b\tc\vd", None, "", " b c d ", "x\xa0y"]
    words = Words(texts, LOWER)
    assert np.diff(words.first).tolist() == [4, 0, 0, 3, 1]
    hashes, start, text = words.windows(3)
    assert text.tolist() == [0, 0, 3] and start.tolist() == [0, 1, 4] and hashes[1] == hashes[2] != hashes[0]
    assert [len(s) for s in shingle_sets(words, 4)] == [1, 0, 0, 1, 1]


@pytest.mark.parametrize("length", [5, 6, 8, 12])
def test_short_items_are_found_wherever_they_stand(length):
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(3000)]
    places = [i % (31 - length) for i in range(len(texts))]
    items = [" ".join(t.split()[p:p + length]) for t, p in zip(texts, places)]
    hashes, _, text = Words(texts, PLAIN).windows(5, short=True)
    found = candidates(Items(list(range(len(items))), shingle_sets(Words(items, PLAIN), 5)), hashes, text, len(texts))
    assert {(i, i) for i in range(len(texts))} <= found


def test_turns_survive_markers_and_backslashes():
    rng = random.Random(5)
    parts = ["\\", "</s>", "[INST]", "[/INST]", "<s>", "a", "\n", "[TURN:", "]", "[/TURN]", "<<SYS>>", "\r\n"]
    for _ in range(5000):  # texts made up of the template's own markers
        turns = [(rng.choice(["user", "assistant", "tool]", ""]), "".join(rng.choices(parts, k=rng.randint(0, 6)))) for _ in range(3)]
        assert parse("".join("".join(render_turn(*t)) for t in turns)) == turns


def test_packing_is_within_a_hundredth_of_the_lower_bound():
    rng = random.Random(1)
    lengths = [rng.randint(1, 1024) for _ in range(5000)]
    bins = improve(best_fit(lengths, 1024), lengths, 1024)
    assert sorted(i for b in bins for i in b) == list(range(5000))
    assert all(sum(lengths[i] for i in b) <= 1024 for b in bins)
    assert len(bins) <= 1.01 * max(sum(lengths) / 1024, sum(n > 512 for n in lengths))


def test_exchanges_empty_a_bin():
    lengths = [6, 3, 5, 4, 2]  # 6+4, 5+3+2 is the only way into two bins of ten
    assert len(improve([[0, 1], [2, 3], [4]], lengths, 10)) == 2

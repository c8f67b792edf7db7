"""Exact byte-level BPE ids at array speed.

A byte-level BPE encodes each pre-token (a word with its leading space, a run
of digits, of punctuation or of white space) on its own.  Texts are cut into
pre-tokens with array operations, each pre-token is looked up by hash, and
only pre-tokens not met before go to the ``tokenizers`` library.  Character
classes are asked of the library too, so the cuts are its own.  Tokenizers of
another kind, and texts that hold special strings, are encoded by the library
as they are.
"""

from __future__ import annotations

import os
import sys
import types

import numpy as np

from tablewarden.llm.hashing import SLICE_BYTES, slices, span_hashes

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE, _END = range(6)
_SENTINEL = 0xD800  # a code unit that no text can hold
#: Entries of the table that is tried first; the rest are found by binary search.
FAST_SLOTS = 1 << 20
#: A worker forgets its pre-tokens beyond so many, which bounds memory.
MAX_KNOWN = 1_000_000


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every span, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Pretokens:
    """Cuts texts into pre-tokens as the byte-level pre-tokenizer does."""

    def __init__(self, tokenizer):
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._classes = np.zeros(0x110000, dtype=np.uint8)
        self._classes[_SENTINEL] = _END

    def _learn(self, points: np.ndarray) -> None:
        for point in points.tolist():
            c = chr(point)
            kinds = [kind for kind, edge in ((_LETTER, "x"), (_NUMBER, "1"), (_OTHER, "!"))
                     if len(self._pieces(edge + c + edge)) == 1]
            self._classes[point] = kinds[0] if kinds else _SPACE

    def cut(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code points of all texts, where pre-tokens start in them, and which end a text.

        A sentinel follows each text and forms a piece of its own.
        """
        joined = "\ud800".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        kind = self._classes[points]
        if not kind.all():
            self._learn(np.unique(points[kind == _UNKNOWN]))
            kind = self._classes[points]
        before = np.concatenate(([_END], kind[:-1])).astype(np.uint8)
        after = np.concatenate((kind[1:], [_END])).astype(np.uint8)
        blank = np.concatenate(([False], points[:-1] == 32))
        start = (kind != before) & ~(blank & (kind < _SPACE))
        # The last blank before a word is cut off from the blanks before it.
        start |= (kind == _SPACE) & (before == _SPACE) & (after < _SPACE)
        start |= kind == _END
        self._split_contractions(points, start)
        return points, np.flatnonzero(start), kind == _END

    @staticmethod
    def _split_contractions(points: np.ndarray, start: np.ndarray) -> None:
        """'s 't 'm 'd 're 've 'll are pieces where an apostrophe begins one."""
        at = np.flatnonzero((points == ord("'")) & start)
        at = at[at + 2 < len(points)]
        one, two = points[at + 1], points[at + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(at), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        start[at[short | long] + 1] = False
        start[at[short] + 2] = True
        start[at[long] + 3] = True


class FrequentLengths:
    """A compact hash table from pre-token keys to their number of ids: one slot a key, no chains."""

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        """The slots, as :meth:`slots` fills them."""
        self._keys, self._lengths = keys, lengths

    @staticmethod
    def slots(keys: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and lengths by slot. Keys come most frequent first and keep their slot; ``size`` is a power of two."""
        slot_keys, slot_lengths = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=np.uint16)
        at, first = np.unique((keys & np.uint64(size - 1)).astype(np.int64), return_index=True)
        slot_keys[at], slot_lengths[at] = keys[first], lengths[first]
        return slot_keys, slot_lengths

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Number of ids of each key, 0 where the table lacks it."""
        slots = (keys & np.uint64(len(self._keys) - 1)).astype(np.int64)
        return np.where(self._keys[slots] == keys, self._lengths[slots], 0).astype(np.int64)


class Encoder:
    """Token ids of whole texts, equal to the library's, with a bounded memory of pre-tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        pre = self.tokenizer.pre_tokenizer
        self._by_piece = (type(pre).__name__ == "ByteLevel" and pre.use_regex and not pre.add_prefix_space
                          and self.tokenizer.normalizer is None and type(self.tokenizer.model).__name__ == "BPE"
                          and self.tokenizer.truncation is None and self.tokenizer.padding is None)
        if self._by_piece:
            self._pretokens = Pretokens(self.tokenizer)
            self._forget()

    def _forget(self) -> None:
        self._fast_keys = np.zeros(FAST_SLOTS, dtype=np.uint64)
        self._fast_rows = np.zeros(FAST_SLOTS, dtype=np.int32)
        self._known, self._known_rows = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int32)  # sorted by key
        self._lengths, self._offsets = np.zeros(1 << 16, dtype=np.int32), np.zeros(1 << 16, dtype=np.int64)
        self._ids, self._used = np.zeros(1 << 18, dtype=np.uint32), 0

    def _add(self, keys: np.ndarray, words: list[str]) -> None:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, dtype=np.uint32)
        lengths = np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(words)).astype(np.int64)
        row, need = len(self._known), self._used + len(ids)
        while row + len(words) > len(self._lengths):
            self._lengths, self._offsets = (np.concatenate((a, np.zeros_like(a))) for a in (self._lengths, self._offsets))
        while need > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        self._lengths[row:row + len(words)] = lengths
        self._offsets[row:row + len(words)] = self._used + np.cumsum(lengths) - lengths
        self._ids[self._used:need] = ids
        self._used = need
        rows = np.arange(row, row + len(words), dtype=np.int32)
        at = np.searchsorted(self._known, keys)
        self._known, self._known_rows = np.insert(self._known, at, keys), np.insert(self._known_rows, at, rows)
        slots = (keys & np.uint64(FAST_SLOTS - 1)).astype(np.int64)
        free = self._fast_keys[slots] == 0
        self._fast_rows[slots[free]] = rows[free]
        self._fast_keys[slots[free]] = keys[free]
        # Where two new keys met in one slot, keep the pair that was written last.
        self._fast_keys[slots[free]] = keys[self._fast_rows[slots[free]] - row]

    def _rows_of(self, keys: np.ndarray, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slots = (keys & np.uint64(FAST_SLOTS - 1)).astype(np.int64)
        rows = self._fast_rows[slots]
        missed = np.flatnonzero(self._fast_keys[slots] != keys)
        if len(missed):
            distinct, first, back = np.unique(keys[missed], return_index=True, return_inverse=True)
            place = np.searchsorted(self._known, distinct)
            known = place < len(self._known)
            known[known] = self._known[place[known]] == distinct[known]
            if not known.all():
                at = missed[first[~known]]
                self._add(distinct[~known],
                          [points[a:b].tobytes().decode("utf-32-le") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            rows[missed] = self._known_rows[np.searchsorted(self._known, distinct)][back]
        return rows

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokens of all texts: key, text number, code points, start and end."""
        if len(self._known) > MAX_KNOWN:
            self._forget()
        points, starts, is_end = self._pretokens.cut(texts)
        ends = np.concatenate((starts[1:], [len(points)]))
        real = ~is_end[starts]
        text = np.cumsum(~real)[real]
        starts, ends = starts[real], ends[real]
        return span_hashes(points, starts, ends) | np.uint64(1), text, points, starts, ends

    def _parts(self, texts: list[str | None]):
        """Slices of the texts, and which of each slice's texts only the library can encode."""
        texts = [t or "" for t in texts]
        for part in slices(texts, SLICE_BYTES // 2):
            some = texts[part]
            whole = [not self._by_piece or any(s in t for s in self._special) for t in some]
            yield some, ["" if w else t for w, t in zip(whole, some)], np.flatnonzero(whole).tolist()

    def _by_library(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as the library gives them, without added begin or end ids; null is empty."""
        out: list[np.ndarray] = []
        for some, plain, whole in self._parts(texts):
            encoded = [np.empty(0, dtype=np.uint32)] * len(some)
            if len(whole) < len(some):
                keys, text, *where = self._pieces(plain)
                rows = self._rows_of(keys, *where)
                lengths = self._lengths[rows].astype(np.int64)
                counts = np.bincount(text, weights=lengths, minlength=len(some)).astype(np.int64)
                encoded = np.split(self._ids[ragged(self._offsets[rows], lengths)], np.cumsum(counts)[:-1])
            for i in whole:
                encoded[i] = np.array(self._by_library(some[i]), dtype=np.uint32)
            out.extend(encoded)
        return out

    def count(self, texts: list[str | None], frequent: FrequentLengths) -> np.ndarray:
        """Number of ids of each text: frequent pre-tokens by the given table, others by this worker's memory."""
        out = [np.empty(0, dtype=np.int64)]
        for some, plain, whole in self._parts(texts):
            counts = np.zeros(len(some), dtype=np.int64)
            if len(whole) < len(some):
                keys, text, points, starts, ends = self._pieces(plain)
                lengths = frequent.find(keys)
                rare = np.flatnonzero(lengths == 0)
                rows = self._rows_of(keys[rare], points, starts[rare], ends[rare])  # may replace the lengths by longer ones
                lengths[rare] = self._lengths[rows]
                counts += np.bincount(text, weights=lengths, minlength=len(some)).astype(np.int64)
            for i in whole:
                counts[i] = len(self._by_library(some[i]))
            out.append(counts)
        return np.concatenate(out)

    def frequent(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pre-tokens of the texts: key, occurrences and number of ids."""
        keys = [np.empty(0, dtype=np.uint64)]
        lengths = [np.empty(0, dtype=np.int32)]
        for some, plain, whole in self._parts(texts):
            if len(whole) < len(some):
                found, _, *where = self._pieces(plain)
                keys.append(found)
                rows = self._rows_of(found, *where)
                lengths.append(self._lengths[rows])
        distinct, first, times = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
        return distinct, times, np.concatenate(lengths)[first]


def worker_encoder(path: str) -> Encoder:
    """The worker's encoder for a file; it outlives tasks, so later tasks know earlier pre-tokens."""
    kept = vars(sys.modules.setdefault("_worker_encoders", types.ModuleType("_worker_encoders")))
    if path not in kept:
        kept[path] = Encoder(path)
    return kept[path]

"""Words of whole texts and their hashes, computed per Arrow batch with numpy.

A word is a run of bytes other than the six ASCII white-space characters.
Words and windows of words are hashed by Rabin-Karp prefix sums modulo 2**64,
so one pass over the bytes yields the hash of any span.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
PLAIN = bytes.maketrans(*(b.encode() for b in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ" + string.punctuation,
                                               "abcdefghijklmnopqrstuvwxyz" + " " * len(string.punctuation))))
#: Texts are handled in slices of about so many bytes, which bounds memory.
SLICE_BYTES = 1 << 20

_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i for i in 0..n, kept between calls."""
    if len(_powers.get("up", ())) <= n:
        size = max(n + 1, SLICE_BYTES)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be used alone."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of each span ``values[start:end]``."""
    up, down = _power_tables(len(values))
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:len(values)], out=prefix[1:])
    return mixed((prefix[ends] - prefix[starts]) * down[starts])


class Words:
    """The words of several texts: hashes in text order, and where each text's words begin."""

    def __init__(self, texts: list[str | None], fold: bytes | None = None):
        """``fold`` maps bytes before words are taken: LOWER for case, PLAIN for case and ASCII punctuation."""
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        joined = b" ".join([b"", *raw, b""])
        self.bytes = joined.translate(fold) if fold else joined
        codes = np.frombuffer(self.bytes, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[codes].view(np.int8))) + 1
        self.starts, self.ends = edges[0::2], edges[1::2]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        text_starts = np.concatenate(([0], np.cumsum(sizes + 1))) + 1
        #: Words ``first[i]:first[i + 1]`` belong to text i.
        self.first = np.searchsorted(self.starts, text_starts)
        self.hashes = span_hashes(codes, self.starts, self.ends)

    def windows(self, length: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every window of ``length`` words that lies in one text: hash, first word, text number.

        With ``short``, a text of fewer words is one window of all its words.
        """
        counts = np.diff(self.first)
        per_text = np.maximum(counts - length + 1, np.minimum(counts, 1) if short else 0)
        text = np.repeat(np.arange(len(counts)), per_text)
        before = np.cumsum(per_text) - per_text
        start = np.arange(len(text)) - before[text] + self.first[text]
        end = np.minimum(start + length, self.first[text + 1]) if short else start + length
        return span_hashes(self.hashes, start, end), start, text


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its word shingles.

    A text with fewer words than ``length`` has its whole word sequence as
    its one shingle; a text without words has none.
    """
    hashes, _, text = words.windows(length, short=True)
    bounds = np.searchsorted(text, np.arange(len(words.first))).tolist()
    return [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]


def slices(texts: list[str | None], max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of the texts, of about ``max_bytes`` each; no text is cut."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= max_bytes:
            yield slice(begin, i + 1)
            begin, size = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))

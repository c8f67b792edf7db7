"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces, with the odd piece
first.  Pieces are spread over groups of bounded size that are packed side by
side; a group starts from best fit in decreasing length and is improved by
moves and exchanges between sequences that still have room.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.bpe import worker_encoder
from tablewarden.llm.hashing import slices
from tablewarden.llm.storage import stored

#: Pieces packed together.  Each group wastes less than one sequence.
GROUP_PIECES = 40_000


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_type: str = "<u4") -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids``.

    Every text is encoded whole and followed by ``end_id``; null texts are
    empty.  ``ids`` are little-endian unsigned integers of 32 bits, or of 16
    (``id_type`` ``<u2``) where the vocabulary allows.  Repeated rows are cut
    each; an empty table gives an empty result; other columns are not read.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for part in slices(texts):
                rows: list[tuple] = []
                for doc_id, ids in zip(doc_ids[part], encoder.encode(texts[part])):
                    ids = np.append(ids, np.uint32(end_id)).astype(id_type)
                    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                names = ["doc_id", "piece", "start", "length", "ids"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*rows), kinds)], names=names)

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest item first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        room -= length
        if room:
            by_room[room].append(at)
            rooms |= 1 << room
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Move and exchange items between underfull bins while that raises the sum of squared fills.

    A bin takes one or two items from an emptier place and gives back at most
    one, so full bins grow at the cost of others until those are empty.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    least = -(-sum(fill) // capacity)
    improved = True
    while improved and sum(map(bool, bins)) > least:
        improved = False
        under = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: -fill[b])
        # Where one item, or two items of a bin, of a given total length can be had: emptiest bin last.
        offers: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
        for b in under:
            one_each = {lengths[i]: i for i in bins[b]}
            items = sorted(one_each.values(), key=lengths.__getitem__)
            for k, i in enumerate(items):
                offers[lengths[i]].append((b, (i,)))
                for j in items[:k]:
                    if lengths[i] + lengths[j] <= capacity:
                        offers[lengths[i] + lengths[j]].append((b, (i, j)))
        changed: set[int] = set()
        for b in under:
            if b in changed:
                continue
            step = _best_step(b, bins, fill, lengths, capacity, offers, changed)
            if step:
                given, other, taken = step
                for i in taken:
                    bins[other].remove(i)
                    bins[b].append(i)
                if given is not None:
                    bins[b].remove(given)
                    bins[other].append(given)
                gain = sum(lengths[i] for i in taken) - (0 if given is None else lengths[given])
                fill[b] += gain
                fill[other] -= gain
                changed |= {b, other}
                improved = True
    return [b for b in bins if b]


def _best_step(b, bins, fill, lengths, capacity, offers, changed):
    """The step that fills bin ``b`` most: (item given or None, other bin, items taken)."""
    room = capacity - fill[b]
    gifts = [(None, 0), *((i, n) for n, i in {lengths[i]: i for i in bins[b]}.items())]
    for gain in range(room, 0, -1):
        for given, length in gifts:
            at = offers.get(length + gain)
            while at and at[-1][0] in changed:
                at.pop()
            if at and at[-1][0] != b and fill[b] + gain > fill[at[-1][0]]:
                return given, *at[-1]
    return None


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a ``length`` of 1 to ``capacity``; its other columns are
    kept, but for those named like the two new ones.  No sequence exceeds
    ``capacity`` and offsets leave no gaps.  An empty table gives an empty
    result; equal rows are packed each, and spread over all groups.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    # Columns are numbered meanwhile, so that none is called like the group; the last number is the group's.
    names = [str(i) for i in range(len(pieces.columns) + 1)]
    length, number_of_group = names[pieces.columns.index("length")], names[-1]

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.reset_index(drop=True)
        lengths = group[length].tolist()
        sequence, offset = np.zeros(len(group), dtype=np.int64), np.zeros(len(group), dtype=np.int64)
        for number, items in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            sequence[items] = (int(group[number_of_group].iloc[0]) << 32) + number
            offset[items] = np.cumsum([0, *(lengths[i] for i in items[:-1])])
        return group.drop(columns=number_of_group).assign(sequence_id=sequence, offset=offset)

    place = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.lit(groups))
    numbered = pieces.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(pieces.columns, names)], place.alias(number_of_group))
    schema = ", ".join(f"`{n}` {f.dataType.simpleString()}" for n, f in zip(names, pieces.schema))
    return (numbered.groupBy(number_of_group).applyInPandas(pack_group, f"{schema}, sequence_id long, offset long")
            .toDF(*pieces.columns, "sequence_id", "offset"))

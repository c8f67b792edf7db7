"""Conversations as training text that can be read back exactly.

Each turn is wrapped in its role's markers.  A text that holds a marker, or
ends in what would change one, is escaped: the turn is rendered, parsed again
and compared with its source, and only turns that come back different get
escapes.  The parser needs no look-ahead: a marker counts unless an odd
number of backslashes precedes it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Markers around a turn. Other roles are named in their opening marker.
MARKERS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"), "system": ("<<SYS>>", "<</SYS>>")}
OTHER = ("[TURN:{}]", "[/TURN]")
#: A match begins with the first backslash of a run, so long runs are read once.
_CONTROL = re.compile(r"(?<!\\)(\\*)(\[/?INST\]|</?s>|<</?SYS>>|\[/TURN\]|\[TURN:|$(?![\s\S]))")
_OPENINGS = {opening: (role, closing) for role, (opening, closing) in MARKERS.items()}


def escape(text: str) -> str:
    """Double the backslashes before every marker and before the end, and add one before each marker."""
    return _CONTROL.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Opening marker, body and closing marker of a turn that parses back to itself."""
    opening, closing = MARKERS.get(role) or (OTHER[0].format(role.encode().hex()), OTHER[1])
    for body in (text, escape(text)):
        if parse(opening + body + closing) == [(role, text)]:
            return opening, body, closing
    raise ValueError(f"a turn of role {role!r} does not survive formatting")


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The turns of a formatted conversation; None if it is not one."""
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith("[TURN:", at):
            past = formatted.find("]", at) + 1
            try:
                role, closing = bytes.fromhex(formatted[at + 6:past - 1]).decode(), OTHER[1]
            except ValueError:
                return None
        else:
            opening = next((o for o in _OPENINGS if formatted.startswith(o, at)), None)
            if opening is None:
                return None
            past, (role, closing) = at + len(opening), _OPENINGS[opening]
        text = []
        for m in _CONTROL.finditer(formatted, past):
            text += [formatted[past:m.start()], "\\" * (len(m[1]) // 2)]
            past = m.end()
            if len(m[1]) % 2:
                text.append(m[2])
            elif m[2] == closing:
                break
            else:
                return None
        else:
            return None
        turns.append((role, "".join(text)))
        at = past
    return turns


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of every conversation.

    ``turns`` has a row for each turn: ``conv_id, turn, role, text``.  Rows
    are ordered by turn, ties by role and text; repeated rows stay.  A null
    role or text is empty; a null ``turn`` comes first; rows without a
    ``conv_id`` form one conversation.  ``loss_spans`` are the (start, end)
    places of assistant texts in ``formatted``, counted in code points; an
    escaped text is longer there than in its source.  An empty table gives an
    empty result.
    """
    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts = [render_turn(role, text) for role, text in zip(frame["role"], frame["text"])]
            yield frame.drop(columns="text").assign(
                piece=["".join(p) for p in parts], opening=[len(p[0]) for p in parts], body=[len(p[1]) for p in parts],
                text=frame["text"])

    empty = {c: F.coalesce(c, F.lit("")) for c in ("role", "text")}
    rendered = (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").withColumns(empty)
                .mapInPandas(render, "conv_id long, turn long, role string, piece string, opening long, body long, text string"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "piece", "opening", "body", F.length("piece").cast("long").alias("size"))))
    whole = rendered.groupBy("conv_id").agg(ordered.alias("turns"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: long, end: long>>").alias("spans"))
    spans = F.aggregate("turns", start, lambda seen, t: F.struct(
        (seen.at + t["size"]).alias("at"),
        F.when(t["role"] == "assistant", F.concat(seen.spans, F.array(F.struct(
            (seen.at + t["opening"]).alias("start"), (seen.at + t["opening"] + t["body"]).alias("end"))))).otherwise(seen.spans).alias("spans")))
    return whole.select("conv_id", F.array_join(F.col("turns.piece"), "").alias("formatted"), spans["spans"].alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, loss_text, formatted_chars`` of formatted conversations.

    ``turns`` are parsed back; ``loss_text`` is all text under the loss mask,
    without escapes.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            masked = []
            for text, spans in zip(frame["formatted"], frame["loss_spans"]):
                opening, closing = MARKERS["assistant"]
                bodies = (parse(opening + text[s["start"]:s["end"]] + closing) for s in spans)
                masked.append("".join(turn[0][1] for turn in bodies))
            turns = [[{"role": r, "text": t} for r, t in parse(text)] for text in frame["formatted"]]
            yield pd.DataFrame({"conv_id": frame["conv_id"], "turns": turns, "loss_text": masked,
                                "formatted_chars": frame["formatted"].str.len()})

    return formatted.mapInPandas(read, "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")

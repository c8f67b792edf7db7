"""Rendering values as text, null-safe comparison and pattern helpers.

Values print as stored: integers plain and decimals with their scale
(``0.60``), because casting a decimal column to string keeps the scale.
JSON round trips are avoided on purpose: they turn ``0.60`` into ``0.6``.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Lets executors run the functions below without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_text(col: Column | str) -> Column:
    """The value as text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def blank_if_null(col: Column) -> Column:
    """Text of a value with null printed as the empty string."""
    return F.coalesce(as_text(col), F.lit(""))


def differs(old: Column, new: Column) -> Column:
    """True when two values differ, treating two nulls as equal."""
    return ~old.eqNullSafe(new)


def rows_differ(left: str, right: str, fields: Sequence[str]) -> Column:
    """True when two struct columns differ in any field, null-safely."""
    cond = F.lit(False)
    for f in fields:
        cond = cond | differs(F.col(f"{left}.{f}"), F.col(f"{right}.{f}"))
    return cond


def key_values_text(cols: Sequence[str]) -> Column:
    """The key parts as an array of text, in the listed order."""
    return F.array(*[as_text(c) for c in cols])


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def all_present(cols: Sequence[str]) -> Column:
    return ~any_null(cols)


def stable_token(cols: Sequence[Column | str], modulus: int, seed: int = 0) -> Column:
    """A per-row integer in ``[0, modulus)`` computed from the row's key.

    A hash of the key rather than ``rand()``: the same row gets the same
    value in every task retry and in every place a run reports or writes it.
    """
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(F.lit(seed), *exprs), F.lit(modulus))


def _composed(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFC")


def spelling(name: Column) -> Column:
    """What stays of a name apart from case, spaces and the form of its letters: equal for names spelt alike."""
    composed = F.pandas_udf(_composed, StringType())(name)
    return F.regexp_replace(F.trim(F.lower(composed)), " +", " ")

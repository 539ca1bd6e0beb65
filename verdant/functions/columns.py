"""Scalar column helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def argmax_position(cols: Sequence[str | Column]) -> Column:
    """0-based position of the largest non-null value among ``cols``.

    The first position wins ties; nulls are skipped; when every value is null
    the result is null. ``array_max`` ignores nulls and ``array_position``
    finds the first equal element, so the whole thing is two native calls.
    """
    arr = F.array(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.array_position(arr, F.array_max(arr)) - 1).cast(T.IntegerType())


def numeric_text(col: str | Column, scale: int = 18) -> Column:
    """Plain decimal text of a double: ``5.0``, ``51.0``, ``0.5``.

    Spark's own cast to string switches to scientific notation outside
    ``[1e-3, 1e7)``. Going through a decimal keeps positional notation; trailing
    zeros are then trimmed down to one digit after the point. Values beyond
    the decimal's range give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    as_decimal = c.try_cast(T.DecimalType(38, scale)).cast(T.StringType())
    return F.regexp_replace(as_decimal, r"(\.[0-9]*?[0-9])0*$", "$1")


def coerced_literal(value: str, data_type: T.DataType) -> Column:
    """A text literal read as ``data_type``; null when it does not parse.

    With ANSI mode on, comparing a numeric column with a non-numeric string
    raises an error. Converting each literal with ``try_cast`` first makes a
    bad literal match nothing instead.
    """
    return F.lit(value).try_cast(data_type)


def has_word(col: str | Column, word: str) -> Column:
    """True when ``col``, split on single spaces, holds ``word`` exactly."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_contains(F.split(c, " "), word)


def word_count(col: str | Column) -> Column:
    """Number of pieces when ``col`` is split on single spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.size(F.split(c, " ")).cast(T.IntegerType())

"""Strict parsing of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, get, inline, lit, struct, when

# Space and all ASCII control characters below it.
_TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def trimmed_field(array_column: str, index: int) -> Column:
    """Return the trimmed element at ``index`` of an array column, or null if out of bounds."""
    return btrim(get(array_column, index), lit(_TRIM_CHARS))


def parse_strict_integer(text: Column, integer_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``integer_type``; null if invalid or on overflow."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(integer_type))


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap expensive named columns in a generator so downstream filters reuse their values.

    Spark pushes a predicate through a plain projection by inlining the projection's expressions,
    which would parse each line once per condition. A generator blocks this predicate pushdown.
    """
    return inline(array(struct(*columns)))

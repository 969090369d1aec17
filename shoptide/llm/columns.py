"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
)

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcasting this many rows of a few numeric columns takes under 100 MB.
_MOST_BROADCAST_ROWS = 500_000


def as_column(column: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(column) if isinstance(column, str) else column


def sanitize_text(column: Column | str) -> Column:
    """Convert null to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(as_column(column).cast("string")), lit(""))


def word_count(column: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    count = regexp_count(as_column(column).cast("string"), lit(WORD_PATTERN))
    return coalesce(count, lit(0)).cast("bigint")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_lookup_value(
    rows: DataFrame, key: Column, table: DataFrame, name: str
) -> DataFrame:
    """Left join a lookup table on ``key`` and add its ``value`` as ``name``, or null if unmatched.

    ``table`` must have one row per ``key``, contain only numbers and be cheap to count. A small
    table is broadcast to avoid shuffling the text in ``rows``. Otherwise both sides are shuffled,
    and adaptive query execution handles skewed keys.
    """
    join_key = temp_column_name()
    lookup_df = table.select(struct("key").alias(join_key), col("value").alias(name))
    if table.count() <= _MOST_BROADCAST_ROWS:
        lookup_df = broadcast(lookup_df)
    return rows.join(lookup_df, struct(key.alias("key")) == col(join_key), "left").drop(
        join_key
    )

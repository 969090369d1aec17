"""Row filters that support Parquet predicate pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed to the scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))

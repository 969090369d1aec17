"""Parser for access log lines: ``address user - dd/MM/yyyy:HH:mm:ss zone method url``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    split,
    substring,
    try_make_timestamp,
    unix_seconds,
    when,
)

from shoptide.functions.text import with_pushdown_barrier, trimmed_field

# Index of each field in the space-delimited line. The zone field is unreliable and is ignored.
_FIELD_POSITIONS = {"ip": 0, "user_id": 1, "epoch_s": 3, "method": 5, "url": 6}
_FIELD_COUNT = 7

_TIMESTAMP_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
# Start position and length of the year, month, day, hour, minute and second in a timestamp.
_TIMESTAMP_PART_SPANS = [(7, 4), (4, 2), (1, 2), (12, 2), (15, 2), (18, 2)]


def _parse_epoch_seconds(text: Column, time_zone: str) -> Column:
    parts = [
        substring(text, start, length).try_cast("int")
        for start, length in _TIMESTAMP_PART_SPANS
    ]
    timestamp = try_make_timestamp(*parts, lit(time_zone))
    return when(text.rlike(_TIMESTAMP_PATTERN), unix_seconds(timestamp))


def decode_access_log(
    lines: DataFrame, fields: Mapping[str, str], time_zone: str = "UTC"
) -> DataFrame:
    """Parse each ``line`` into request columns and add a rejection ``reason`` if it is invalid.

    Timestamps are parsed in ``time_zone``; text is not URL-decoded or case-normalized. The reason
    is the first failed check, in order: ``too_few_fields``, ``bad_time``, ``empty_url``.
    """
    raw_fields_df = lines.withColumn(
        "parts", split("line", " ", _FIELD_COUNT + 1)
    ).select(
        *lines.columns,
        *[
            trimmed_field("parts", _FIELD_POSITIONS[name]).alias(name)
            for name in fields
        ],
    )
    field_cols = {name: col(name) for name in fields}
    field_cols["epoch_s"] = _parse_epoch_seconds(col("epoch_s"), time_zone).alias(
        "epoch_s"
    )
    return raw_fields_df.select(
        *lines.columns, with_pushdown_barrier(*field_cols.values())
    ).withColumn(
        "reason",
        when(col("url").isNull(), "too_few_fields")
        .when(col("epoch_s").isNull(), "bad_time")
        .when(col("url") == "", "empty_url"),
    )

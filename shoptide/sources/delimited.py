"""Comma-separated event lines: no header, no quoting, and the event time in the last field."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, get, split, when

from shoptide.functions.text import (
    with_pushdown_barrier,
    parse_strict_integer,
    trimmed_field,
)
from shoptide.functions.times import is_valid_time


def decode_delimited(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse each ``line`` into typed ``fields`` and add a rejection ``reason`` if it is invalid.

    Fields are trimmed and extra fields are ignored. The reason is the first failed check, in order:
    ``too_few_fields``, ``bad_number``, ``bad_time`` (outside the years 1970 to 9999).
    """
    field_cols = []
    for index, (name, data_type) in enumerate(fields.items()):
        text = trimmed_field("parts", index)
        value = text if data_type == "string" else parse_strict_integer(text, data_type)
        field_cols.append(value.alias(name))
    has_too_few_fields = get("parts", len(fields) - 1).isNull().alias("is_short")
    parsed_df = lines.withColumn("parts", split("line", ",", len(fields) + 1)).select(
        *lines.columns, with_pushdown_barrier(*field_cols, has_too_few_fields)
    )

    *data_fields, time_field = fields
    reason = when(col("is_short"), "too_few_fields")
    for name in data_fields:
        if fields[name] != "string":
            reason = reason.when(col(name).isNull(), "bad_number")
    reason = reason.when(~is_valid_time(time_field), "bad_time")
    return parsed_df.withColumn("reason", reason).drop("is_short")


def encode_delimited(fields: Mapping[str, str]) -> Column:
    """Serialize a row's ``fields`` as a comma-separated line."""
    return concat_ws(",", *[col(name).cast("string") for name in fields])


def encoding_error_reason(fields: Mapping[str, str]) -> Column:
    """Return the reason a row cannot round-trip through the delimited format, or null if it can."""
    null_checks = [when(col(name).isNull(), f"missing_{name}") for name in fields]
    separator_checks = [
        when(col(name).rlike(r"[,\r\n]"), f"separator_in_{name}")
        for name, data_type in fields.items()
        if data_type == "string"
    ]
    return coalesce(*null_checks, *separator_checks)

"""Decode order lines from JSON messages: one object per message, with camelCase field names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, schema_of_variant, when

from shoptide.functions.text import with_pushdown_barrier
from shoptide.functions.times import is_valid_time

# Columns required to determine an order line's value and event time.
SALE_COLUMNS = ("order_id", "site_id", "price", "quantity", "epoch_ms")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _to_camel_case(column: str) -> str:
    if column == "epoch_ms":
        return "timestamp"
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _extract_field(column: str, data_type: str) -> Column:
    value = expr(f"get(objects, 0).{_to_camel_case(column)}")
    if data_type == "string":
        value = when(schema_of_variant(value) == "STRING", value.cast("string"))
    return value.alias(column)


def decode_order_messages(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse the JSON in ``line`` into typed ``fields`` and add a rejection ``reason`` column.

    Missing fields and fields of the wrong JSON type are null. The reason is the first failed check:
    ``not_a_json_object``, ``missing_<column>`` for :data:`SALE_COLUMNS`, then ``bad_time``.
    """
    # Parse string fields as variants, or numbers and objects would be silently coerced to strings.
    fields_ddl = ", ".join(
        f"{_to_camel_case(name)} {'variant' if data_type == 'string' else data_type}"
        for name, data_type in fields.items()
    )
    # from_json ignores trailing content, so wrap the payload in an array with a sentinel holding
    # its hash. The sentinel is the second element only if the payload is exactly one JSON value.
    wrapped_json = expr("""concat('[', line, ',{"seal":', xxhash64(line), '}]')""")
    objects = from_json(
        wrapped_json, f"array<struct<{fields_ddl}, seal bigint>>", _STRICT_JSON_OPTIONS
    )
    is_object = expr(
        "get(objects, 0) IS NOT NULL AND get(objects, 1).seal <=> xxhash64(line)"
    )
    parsed_df = lines.select(
        "*", with_pushdown_barrier(objects.alias("objects"))
    ).select(
        *lines.columns,
        *[_extract_field(name, data_type) for name, data_type in fields.items()],
        is_object.alias("is_object"),
    )

    reason = when(~col("is_object"), "not_a_json_object")
    for name in SALE_COLUMNS:
        reason = reason.when(col(name).isNull(), f"missing_{name}")
    reason = reason.when(~is_valid_time("epoch_ms"), "bad_time")
    return parsed_df.withColumn("reason", reason).drop("is_object")

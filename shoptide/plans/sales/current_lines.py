"""The ``current`` table, which provides the latest version of every order line.

Each merge appends new versions to a change log that is compacted periodically, so its cost is
proportional to the number of changes. Read the table through :func:`read_current_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.types import StructType

from shoptide.session import run_concurrently
from shoptide.sinks.changes import ChangeLog
from shoptide.sinks.tables import claim_table_path, overwrite_table
from shoptide.sources.feeds import SUB_ORDER
from shoptide.sources.inputs import default_to_raw_source, read_stored

# Version precedence: latest event time, then messages over stored rows, then latest arrival.
_PRECEDENCE_COLUMNS = ("epoch_ms", "from_message", "seq")
_VALUE_COLUMNS = ("order_id", "site_id", "price", "quantity", "order_status")
_VERSION_KEY_COLUMNS = ("sub_order_id", "epoch_ms")


def _open_change_log(spark: SparkSession, output: str) -> ChangeLog:
    source_fields = [
        f"{name} {SUB_ORDER.columns[name]}"
        for name in (*_VERSION_KEY_COLUMNS, "seq", *_VALUE_COLUMNS)
    ]
    schema = ", ".join([*source_fields, "from_message boolean", "was_stored boolean"])
    return ChangeLog(spark, f"{output}/current", StructType.fromDDL(schema))


def _with_version_origin(lines: DataFrame, from_message: bool) -> DataFrame:
    origin_columns = {
        "from_message": lit(from_message),
        "was_stored": lit(not from_message),
    }
    return lines.withColumns(origin_columns)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("sub_order_id").agg(
        F.max(struct(*_PRECEDENCE_COLUMNS, *_VALUE_COLUMNS)).alias("winner"),
        bool_or("was_stored").alias("was_stored"),
    )
    return latest.select("sub_order_id", "winner.*", "was_stored")


def read_current_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest version of each order line from the output of :func:`sub_order_merge`.

    ``action`` indicates whether a line was ``inserted``, ``updated`` or ``kept`` as first loaded.
    """
    action = (
        when(~col("from_message"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
        .alias("action")
    )
    lines = _get_latest_versions(_open_change_log(spark, output).read())
    return lines.select("sub_order_id", *_VALUE_COLUMNS, SUB_ORDER.timestamp, action)


def sub_order_merge(
    spark: SparkSession, sub_order: str, messages: str, output: str
) -> DataFrame:
    """Upsert order-line messages into ``current`` and write invalid ones to ``quarantine``.

    The first run bootstraps the table from ``sub_order``. The merge is idempotent: replaying the
    same messages changes no values.
    """
    stored = read_stored(spark, sub_order, SUB_ORDER, _VERSION_KEY_COLUMNS).accepted
    decoded = read_stored(
        spark, default_to_raw_source(messages), SUB_ORDER, _VERSION_KEY_COLUMNS
    )
    claim_table_path(spark, f"{output}/current")
    change_log = _open_change_log(spark, output)
    if change_log.next_version == 0:
        change_log.append(_with_version_origin(stored, from_message=False), 0)
    run_concurrently(
        spark,
        lambda: change_log.append(
            _with_version_origin(decoded.accepted, from_message=True),
            change_log.next_version,
        ),
        lambda: overwrite_table(decoded.rejected, f"{output}/quarantine/sub_order"),
    )
    change_log.compact(_get_latest_versions)
    return read_current_lines(spark, output)

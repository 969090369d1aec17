"""The user behavior ``archive``: deduplicated, partitioned by day and compacted into large files.

Duplicate deliveries of an event are recorded in ``copies``. Together the two tables hold the set
of all rows ever landed, and compaction only adds to that set. Loads are therefore idempotent: they
may repeat, overlap or arrive in any order, and an interrupted load can simply be rerun.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, count, expr, lit, when

from shoptide.functions.times import epoch_to_date
from shoptide.operators.joins import lookup_join
from shoptide.session import changed_settings, limit_task_size
from shoptide.sinks.merged import MergedTable
from shoptide.sinks.tables import append_batch, materialize, read_table
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.inputs import read_with_stable_ids

DUPLICATES_SCHEMA = f"{USER_BEHAVIOR.schema}, day date"
ARCHIVE_SCHEMA = f"{DUPLICATES_SCHEMA}, copy_count bigint"

_DETAIL_COLUMNS = ["user_id", "item_id", "category_id", "behavior"]
_EVENT_KEY_COLUMNS = [*_DETAIL_COLUMNS, "epoch_s"]
_ROW_COLUMNS = ["seq", *_EVENT_KEY_COLUMNS]
# A task writes up to this many day partitions concurrently, to avoid sorting a whole file's rows.
_MAX_OPEN_FILES = 32
# Task-sizing multiplier for the extra cost of grouping a row with its existing archive state.
_ROW_WEIGHT = 1.25


def _append_new_rows(rows: DataFrame, path: str) -> None:
    existing = read_table(rows.sparkSession, path, rows.schema)
    append_batch(lookup_join(rows, existing, rows.columns, "left_anti"), path)


def _merge_event_counts(
    existing: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Merge ``existing`` and ``incoming`` rows, returning the deduplicated events and changed days.

    ``has_changed`` is set if an event has a new row, or more rows than the archive has counted, as
    after an interrupted compaction. ``archived_seq`` is the event's ``seq`` before the merge.
    """
    archived_count = col("counted")
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    distinct_rows = combined.groupBy(*_ROW_COLUMNS).agg(
        F.max("copy_count").alias("counted")
    )
    events = distinct_rows.groupBy(*_EVENT_KEY_COLUMNS).agg(
        epoch_to_date(),
        F.min("seq").alias("seq"),
        count("*").alias("copy_count"),
        F.min(when(archived_count > 0, col("seq"))).alias("archived_seq"),
        (bool_or(archived_count.isNull()) | (count("*") > F.max(archived_count))).alias(
            "has_changed"
        ),
    )
    observation = Observation()
    changed_days = collect_set(when(col("has_changed"), col("day"))).alias("days")
    materialized_events = materialize(
        events.observe(observation, changed_days), "events"
    )
    return materialized_events, observation.get["days"]


def _find_duplicate_rows(events: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the duplicates in ``incoming``, plus archived rows superseded by a lower ``seq``."""
    duplicated_events = events.filter("has_changed AND copy_count > 1")
    first_rows = duplicated_events.select(
        *_EVENT_KEY_COLUMNS, "archived_seq", col("seq").alias("first_seq")
    )
    duplicate_seq = expr("IF(seq = first_seq, archived_seq, seq)")
    matched = lookup_join(incoming, first_rows, _EVENT_KEY_COLUMNS, "inner").withColumn(
        "seq", duplicate_seq
    )
    # Repartition first so the hash table for distinct() is not built in the join tasks.
    return (
        matched.filter("seq > first_seq")
        .select(*_ROW_COLUMNS, epoch_to_date())
        .repartition(*_ROW_COLUMNS)
        .distinct()
    )


def behavior_archive_compaction(
    spark: SparkSession, user_behavior: str, output: str, *, file_megabytes: int = 256
) -> DataFrame:
    """Merge landed behavior events into ``archive``, sending those without a time to ``quarantine``.

    Rows that differ only in ``seq`` are deduplicated into one event with the lowest ``seq`` and
    their number in ``copy_count``. Only day partitions with new rows are rewritten, in files of at
    most about ``file_megabytes``.
    """
    landed = read_with_stable_ids(spark, user_behavior, USER_BEHAVIOR, ["epoch_s"])
    _append_new_rows(landed.rejected, f"{output}/quarantine/{USER_BEHAVIOR.name}")
    archive = MergedTable(spark, f"{output}/archive", "day", ARCHIVE_SCHEMA)

    def read_existing_rows(days: list[date]) -> DataFrame:
        duplicates = read_table(spark, f"{output}/copies", DUPLICATES_SCHEMA).filter(
            col("day").isin(days)
        )
        return archive.read(days).unionByName(
            duplicates.withColumn("copy_count", lit(0))
        )

    def rewrite_partitions(events: DataFrame, days: list[date]) -> None:
        updated_events = events.filter(col("day").isin(days)).drop(
            "archived_seq", "has_changed"
        )
        compaction_conf = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{file_megabytes}m",
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
            "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES),
        }
        # Pass only the days as the change set, so the merge need not scan the events to find them.
        changed_partitions = spark.tvf.explode(lit(days)).toDF("day")
        with changed_settings(spark, compaction_conf):
            archive.merge(
                changed_partitions, lambda _existing, _changes: updated_events
            )

    incoming = landed.accepted
    rows_per_day = dict(incoming.groupBy(epoch_to_date()).count().collect())
    existing = read_existing_rows(list(rows_per_day))
    row_count = existing.count() + sum(rows_per_day.values())
    with limit_task_size(spark, rows=int(row_count * _ROW_WEIGHT)):
        # A task reads a whole row group, and row groups in landed files may be too large to aggregate.
        incoming = materialize(incoming, "load")
        events, changed_days = _merge_event_counts(existing, incoming)
        if changed_days:
            _append_new_rows(_find_duplicate_rows(events, incoming), f"{output}/copies")
            rewrite_partitions(events, changed_days)

    return archive.read().select(
        "seq", "day", *_DETAIL_COLUMNS, USER_BEHAVIOR.timestamp, "copy_count"
    )

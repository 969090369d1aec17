"""Hourly page views and unique visitors per category, maintained by incremental loads.

The output directory has two tables. ``views`` is an append-only record of every processed view.
``traffic`` holds the metrics, partitioned by hour. A load adds only views that are not already
recorded, so loads are idempotent and may overlap or arrive out of order.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    percentile_approx,
    timestamp_seconds,
)

from shoptide.functions.times import HOUR, floor_to
from shoptide.operators.joins import lookup_join
from shoptide.plans.traffic.analysis import views
from shoptide.sinks.merged import MergedTable, upsert_by
from shoptide.sinks.tables import append_batch, materialize, read_table
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.inputs import read_with_stable_ids

TRAFFIC_SCHEMA = "end_s bigint, category_id int, pv bigint, uv bigint"
VIEWS_SCHEMA = "end_s bigint, category_id int, user_id bigint, seq bigint"

_GROUP_KEYS = ("end_s", "category_id")


class CategoryTrafficTables:
    """The ``views`` and ``traffic`` tables in one output directory."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._views_path = f"{output}/views"
        self._traffic = MergedTable(spark, f"{output}/traffic", "end_s", TRAFFIC_SCHEMA)

    def read(self) -> DataFrame:
        """Read the current traffic metrics."""
        window_end = timestamp_seconds("end_s").alias("window_end")
        return self._traffic.read().select(window_end, "category_id", "pv", "uv")

    def apply(self, events: DataFrame) -> None:
        """Add the unprocessed views in ``events``, rewriting only the affected hourly partitions."""
        window_end = (floor_to("epoch_s", HOUR) + HOUR).alias("end_s")
        incoming = views(events).select(window_end, "category_id", "user_id", "seq")
        unprocessed = lookup_join(
            incoming, self._counted_beside(incoming), incoming.columns, "left_anti"
        )
        new_views = materialize(unprocessed, "load")
        if new_views.isEmpty():
            return
        groups = (
            self._counted_beside(new_views).unionByName(new_views).groupBy(*_GROUP_KEYS)
        )
        metrics = groups.agg(
            count("*").alias("pv"), count_distinct("user_id").alias("uv")
        )
        # Upsert the metrics before recording the views, so an interrupted load is reprocessed on retry.
        self._traffic.merge(materialize(metrics, "figures"), upsert_by(*_GROUP_KEYS))
        append_batch(new_views.sortWithinPartitions("end_s"), self._views_path)

    def _counted_beside(self, new_views: DataFrame) -> DataFrame:
        """Read the previously processed views for the hours present in ``new_views``."""
        window_ends = new_views.agg(collect_set("end_s")).first()[0]
        return read_table(self._spark, self._views_path, VIEWS_SCHEMA).filter(
            col("end_s").isin(window_ends)
        )


def split_into_loads(events: DataFrame, loads: int) -> list[DataFrame]:
    """Split ``events`` into consecutive ``seq`` ranges with roughly equal row counts."""
    if loads <= 1:
        return [events]
    percentiles = [i / loads for i in range(1, loads)]
    boundaries = events.agg(percentile_approx("seq", percentiles)).first()[0]
    if boundaries is None:
        return [events]
    seq = col("seq")
    inner_ranges = [(seq > low) & (seq <= high) for low, high in pairwise(boundaries)]
    return [
        events.filter(predicate)
        for predicate in (seq <= boundaries[0], *inner_ranges, seq > boundaries[-1])
    ]


def category_traffic_upsert(
    spark: SparkSession, user_behavior: str, output: str, *, loads: int = 1
) -> DataFrame:
    """Upsert hourly page views and unique visitors per category into ``traffic``.

    A large backlog can be applied in several ``loads``, so that a failure loses only one of them.
    """
    tables = CategoryTrafficTables(spark, output)
    for load in split_into_loads(
        read_with_stable_ids(spark, user_behavior, USER_BEHAVIOR).accepted, loads
    ):
        tables.apply(load)
    return tables.read()

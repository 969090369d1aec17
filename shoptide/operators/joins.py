"""Temporal joins on a key and an event time. Both sides store their event time in ``epoch_s``.

These joins avoid a per-key Cartesian product: either time is part of the join key, or one side is
first reduced to a single row per key and second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    least,
    max_by,
    sequence,
    size,
    struct,
    when,
)

from shoptide.functions.times import DAY, Seconds, floor_div


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key only when both sides come directly from a
    shuffle, which is not true of a table just grouped by ``keys``. Packing the join keys into a
    struct forces that shuffle.
    """
    value_cols = [name for name in lookup_df.columns if name not in keys]
    keyed_lookup = lookup_df.select(struct(*keys).alias("lookup_key"), *value_cols)
    return df.join(keyed_lookup, struct(*keys) == col("lookup_key"), how).drop(
        "lookup_key"
    )


class TimeRangeJoin:
    """Range join that matches rows whose times satisfy ``left + lower <= right <= left + upper``.

    Time is bucketed at twice the width of the range. Each left row is assigned to its own bucket
    and each right row to the one or two that may contain a match, so every pair matches exactly
    once and hot keys are spread across buckets. Results use the aliases ``left`` and ``right``.
    """

    def __init__(self, keys: Sequence[str], lower: Seconds, upper: Seconds):
        if lower > upper:
            raise ValueError("the band's lower bound lies above its upper bound")
        self._keys = keys
        self._lower = lower
        self._upper = upper
        self._width = 2 * (upper - lower + 1)

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        also: Column | None = None,
    ) -> DataFrame:
        """Join two tables or streams (inner, left or semi); ``also`` is an extra join condition."""
        condition = self._condition() if also is None else self._condition() & also
        return self._bucketed_left(left).join(
            self._bucketed_right(right), condition, how
        )

    def right_without_partner(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return the unmatched right rows. Rows in ``right`` must be unique, e.g. by ``seq``."""
        unmatched = self._bucketed_right(right).join(
            self._bucketed_left(left), self._condition(), "left_anti"
        )
        miss_counts = unmatched.groupBy(*right.columns).agg(count("*").alias("misses"))
        return miss_counts.filter(col("misses") == size(self._partner_buckets())).drop(
            "misses"
        )

    def _partner_buckets(self) -> Column:
        earliest = col("epoch_s") - self._upper
        latest = col("epoch_s") - self._lower
        return sequence(
            floor_div(earliest, self._width), floor_div(latest, self._width)
        )

    def _bucketed_left(self, left: DataFrame) -> DataFrame:
        return left.withColumn("bucket", floor_div("epoch_s", self._width)).alias(
            "left"
        )

    def _bucketed_right(self, right: DataFrame) -> DataFrame:
        return right.withColumn("bucket", explode(self._partner_buckets())).alias(
            "right"
        )

    def _condition(self) -> Column:
        time_diff = col("right.epoch_s") - col("left.epoch_s")
        condition = time_diff.between(self._lower, self._upper)
        for name in (*self._keys, "bucket"):
            condition &= col(f"left.{name}") == col(f"right.{name}")
        return condition


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: Seconds,
    output_col: str,
) -> DataFrame:
    """Add the key's latest right row in the past ``tolerance`` seconds as struct ``output_col``.

    Both bounds are inclusive, and ``seq`` breaks ties within a second. Each side is deduplicated by
    key and second and searched in blocks of ``tolerance`` seconds to bound window partition size.
    """
    value_cols = [column for column in right.columns if column not in (*keys, "seq")]
    block = floor_div("epoch_s", tolerance + 1)
    candidates = (
        right.groupBy(*keys, "epoch_s")
        .agg(max_by(struct(*value_cols), "seq").alias("fact"))
        .withColumn("block", explode(array(block, block + 1)))
    )
    left_keys = left.select(*keys, "epoch_s").distinct().withColumn("block", block)
    is_left_row = col("fact").isNull()
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy("epoch_s", is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        candidates.unionByName(left_keys, allowMissingColumns=True)
        .withColumn(output_col, last("fact", ignorenulls=True).over(running_window))
        .filter(
            is_left_row & (col("epoch_s") - col(f"{output_col}.epoch_s") <= tolerance)
        )
    )
    return lookup_join(
        left, matches.select(*keys, "epoch_s", output_col), [*keys, "epoch_s"]
    )


def with_nearest_gap(df: DataFrame, keys: Sequence[str], side_col: str) -> DataFrame:
    """Add ``nearest_gap_s``, the seconds to the nearest opposite-side row with the same key.

    ``side_col`` names a boolean column. The gap is null if the key has no such row. The search uses
    one row per key and second, partitioned by day, with daily summaries to cross day boundaries.
    """
    event_time = col("epoch_s")
    sides = {"true": col(side_col), "false": ~col(side_col)}
    per_second = df.groupBy(
        *keys, floor_div(event_time, DAY).alias("day"), "epoch_s"
    ).agg(
        *[
            F.max(when(condition, event_time)).alias(f"at_{name}")
            for name, condition in sides.items()
        ]
    )
    # The nearest timestamp is the maximum in a backward search and the minimum in a forward one.
    search_specs = {
        f"{name}_{direction}": (f"at_{name}", agg_fn, sort_fn)
        for name in sides
        for direction, agg_fn, sort_fn in (("back", F.max, asc), ("ahead", F.min, desc))
    }
    daily_aggs, cross_day_aggs, distances = [], [], {}
    for name, (time_col, agg_fn, sort_fn) in search_specs.items():
        cross_day_window = Window.partitionBy(*keys).orderBy(sort_fn("day"))
        intraday_window = Window.partitionBy(*keys, "day").orderBy(sort_fn("epoch_s"))
        daily_aggs.append(agg_fn(time_col).alias(name))
        preceding_window = cross_day_window.rowsBetween(Window.unboundedPreceding, -1)
        cross_day_aggs.append(agg_fn(name).over(preceding_window).alias(name))
        distances[name] = F.abs(
            coalesce(agg_fn(time_col).over(intraday_window), name) - event_time
        )

    daily_summaries = (
        per_second.groupBy(*keys, "day")
        .agg(*daily_aggs)
        .select(*keys, "day", *cross_day_aggs)
    )
    min_distances = [
        least(distances[f"{name}_back"], distances[f"{name}_ahead"]).alias(f"to_{name}")
        for name in sides
    ]
    gaps = lookup_join(per_second, daily_summaries, [*keys, "day"]).select(
        *keys, "epoch_s", *min_distances
    )
    gap = when(col(side_col), col("to_false")).otherwise(col("to_true"))
    result = lookup_join(df, gaps, [*keys, "epoch_s"]).withColumn("nearest_gap_s", gap)
    return result.drop("to_true", "to_false")

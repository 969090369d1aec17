"""Page views (``pv``) and unique visitors (``uv``) over stored user behavior events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    timestamp_seconds,
    when,
)

from shoptide.functions.bits import bitmap_offset, word_index, word_mask
from shoptide.functions.times import (
    HOUR,
    MINUTE,
    SHOP_UTC_OFFSET,
    Seconds,
    epoch_to_date,
    floor_to,
    window_end,
)
from shoptide.operators.filters import filter_not_null
from shoptide.operators.ordered import OrderedWindow
from shoptide.operators.windows import SlidingWindows

IS_VIEW = "behavior = 'pv'"

# The size of the visitor bitmap and the multiplier of its hash.
BITMAP_BITS = 1 << 29
BITMAP_SEED = 61

# Sketches of 2^14 registers take at most 16 KiB and have a standard error of 0.8%.
SKETCH_PRECISION = 14


def views(user_behavior: DataFrame, *required_columns: str) -> DataFrame:
    """Filter to page views where the event time and all ``required_columns`` are non-null."""
    return filter_not_null(user_behavior.filter(IS_VIEW), "epoch_s", *required_columns)


def page_views(user_behavior: DataFrame, *, size: Seconds = HOUR) -> DataFrame:
    """Count page views per window."""
    return views(user_behavior).groupBy(window_end(size)).agg(count("*").alias("pv"))


def unique_visitors(user_behavior: DataFrame, *, size: Seconds = HOUR) -> DataFrame:
    """Return the exact count of distinct users with a page view in each window."""
    per_window = views(user_behavior, "user_id").groupBy(window_end(size))
    return per_window.agg(count_distinct("user_id").alias("uv"))


def number_first_views(first_views: DataFrame) -> DataFrame:
    """Add ``uv``, the row number of each user's first view in the window starting at ``epoch_s``."""
    return OrderedWindow.by(first_views, ["epoch_s"], ["seq"]).with_number("uv").rows


def unique_visitors_running(
    user_behavior: DataFrame, *, size: Seconds = HOUR
) -> DataFrame:
    """Return each window's running visitor count at every user's first view, in arrival order."""
    window_start = floor_to("epoch_s", size).alias("epoch_s")
    visits = views(user_behavior, "user_id").groupBy(window_start, "user_id")
    numbered_views = number_first_views(visits.agg(F.min("seq").alias("seq")))
    return numbered_views.select(window_end(size), "user_id", "seq", "uv")


def build_visitor_bitmaps(
    visits: DataFrame, size: Seconds, bits: int, seed: int
) -> DataFrame:
    """Hash users into a bitmap per window (ending at ``end_s``) and return the non-zero words."""
    offsets = visits.select(
        (floor_to("epoch_s", size) + size).alias("end_s"),
        bitmap_offset("user_id", bits, seed).alias("offset"),
    )
    words = offsets.groupBy("end_s", word_index("offset").alias("word"))
    return words.agg(bit_or(word_mask(col("offset"))).alias("bits"))


def count_set_bits(bitmaps: DataFrame) -> DataFrame:
    """Count the set bits, as ``uv``, in each bitmap from :func:`build_visitor_bitmaps`."""
    per_window = bitmaps.groupBy(timestamp_seconds("end_s").alias("window_end"))
    return per_window.agg(F.sum(bit_count("bits")).alias("uv"))


def unique_visitors_bitmap(
    user_behavior: DataFrame,
    *,
    size: Seconds = HOUR,
    bits: int = BITMAP_BITS,
    seed: int = BITMAP_SEED,
) -> DataFrame:
    """Count unique visitors per window using a bitmap. Users whose hashes collide count once."""
    return count_set_bits(
        build_visitor_bitmaps(views(user_behavior, "user_id"), size, bits, seed)
    )


def unique_visitors_sliding(
    user_behavior: DataFrame, *, size: Seconds = HOUR, slide: Seconds = 5 * MINUTE
) -> DataFrame:
    """Compute exact unique visitors, page views and views per visitor for each sliding window."""
    windows = SlidingWindows(size, slide)
    # A user's window ranges never overlap, so counting ranges counts distinct users.
    window_ranges = (
        windows.counts(views(user_behavior, "user_id"), ["user_id"])
        .groupBy("first_window", "last_window")
        .agg(F.sum("cnt").alias("pv"), count("*").alias("uv"))
    )
    per_window = windows.expand(window_ranges).groupBy("window_end")
    return per_window.agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv")).withColumn(
        "pv_per_visitor", col("pv") / col("uv")
    )


def get_distinct_visitor_days(
    user_behavior: DataFrame, utc_offset: Seconds
) -> DataFrame:
    """Return the distinct (``day``, ``user_id``) pairs that have a page view."""
    visits = views(user_behavior, "user_id")
    return visits.select(epoch_to_date("epoch_s", utc_offset), "user_id").distinct()


def daily_visitors(
    user_behavior: DataFrame, *, utc_offset: Seconds = SHOP_UTC_OFFSET
) -> DataFrame:
    """Count visitors per shop-local day: total, new, and retained from the previous day."""
    previous_day = lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    return (
        get_distinct_visitor_days(user_behavior, utc_offset)
        .withColumn("days_away", datediff("day", previous_day))
        .groupBy("day")
        .agg(
            count("*").alias("uv"),
            count_if(col("days_away").isNull()).alias("new_visitors"),
            count_if(col("days_away") == 1).alias("retained_visitors"),
        )
    )


def visitor_sketch(precision: int) -> Column:
    """Return an expression that aggregates ``user_id`` into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg("user_id", precision)


def visitor_estimate_aggregates(precision: int) -> list[Column]:
    """Return the aggregate expressions for exact page views and approximate unique visitors."""
    return [
        count("*").alias("pv"),
        hll_sketch_estimate(visitor_sketch(precision)).alias("uv"),
    ]


def unique_visitors_approx(
    user_behavior: DataFrame, *, size: Seconds = HOUR, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count page views and estimate unique visitors, using one fixed-size sketch per window."""
    per_window = views(user_behavior, "user_id").groupBy(window_end(size))
    return per_window.agg(*visitor_estimate_aggregates(precision))


def build_visitor_summaries(
    user_behavior: DataFrame, *, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Aggregate page views and a fixed-size ``visitors`` sketch per hour and category."""
    groups = views(user_behavior, "user_id").groupBy(window_end(HOUR), "category_id")
    return groups.agg(
        count("*").alias("pv"), visitor_sketch(precision).alias("visitors")
    )


def roll_up_visitors(summaries: DataFrame) -> DataFrame:
    """Roll up summaries into views and estimated visitors per ``day``, by category and in total."""
    level = when(grouping("category_id") == 1, "total").otherwise("category")
    grouping_sets = summaries.groupingSets(
        [["day", "category_id"], ["day"]], "day", "category_id"
    )
    return grouping_sets.agg(
        level.alias("level"),
        F.sum("pv").alias("pv"),
        hll_sketch_estimate(hll_union_agg("visitors")).alias("uv"),
    ).select("day", "level", "category_id", "pv", "uv")

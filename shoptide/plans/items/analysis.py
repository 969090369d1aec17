"""Item leaderboards over stored user behavior. Ties are always broken by ascending item id."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, format_string

from shoptide.functions.times import HOUR, MINUTE, Seconds, window_end
from shoptide.operators.ranking import format_leaderboard_report
from shoptide.operators.windows import SlidingWindows
from shoptide.plans.traffic.analysis import views

WINDOW_SIZE = HOUR
WINDOW_SLIDE = 5 * MINUTE
TOP_N = 3

# Operations report format: one line per rank, and a separator at the end of each block.
_REPORT_ENTRY_FORMAT = "No%d: 商品ID=%d 浏览量=%d"
_REPORT_SEPARATOR = "=" * 34

# A frequent-items sketch with m counters overcounts by at most _SKETCH_ERROR * total / m.
_SKETCH_ERROR = 3.5


def hot_items(
    user_behavior: DataFrame,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Return the most viewed items in each sliding window."""
    windows = SlidingWindows(size, slide)
    counts = windows.counts(views(user_behavior, "item_id"), ["item_id"])
    return windows.leaders(counts, "item_id", top)


def hot_items_by_category(
    user_behavior: DataFrame,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Return the most viewed items per category and sliding window.

    Each view is grouped by the category on its own row. Null categories form their own group.
    """
    windows = SlidingWindows(size, slide)
    counts = windows.counts(views(user_behavior, "item_id"), ["category_id", "item_id"])
    return windows.leaders(counts, "item_id", top, groups=["category_id"])


def trending_items(
    user_behavior: DataFrame,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Return the items whose views grew most compared with the window ending ``size`` earlier."""
    windows = SlidingWindows(size, slide)
    # Emit each pane a second time, shifted forward by one window length, to avoid a self-join.
    panes = windows.pane_counts(
        views(user_behavior, "item_id"), ["item_id"]
    ).selectExpr(
        "item_id",
        f"stack(2, epoch_s, cnt, 0L, epoch_s + {size}, 0L, cnt) AS (epoch_s, cnt, previous_cnt)",
    )
    counts = windows.stretches(windows.spans(panes), ["item_id"])
    growing_items = counts.withColumn("gain", expr("cnt - previous_cnt")).filter(
        "gain > 0"
    )
    return windows.leaders(growing_items, "item_id", top, score="gain")


def hot_items_approx(
    user_behavior: DataFrame, *, size: Seconds = HOUR, share: float = 0.01
) -> DataFrame:
    """Find the items with at least ``share`` of a window's views, using fixed memory.

    The frequent-items sketch has no false negatives. It may overcount by a tenth of ``share``, so
    items slightly below the threshold can also appear. ``total_views`` is exact.
    """
    max_error = share / 10
    max_items = math.ceil(2 / share)
    num_counters = math.ceil(_SKETCH_ERROR / max_error)
    frequent_items = (
        views(user_behavior, "item_id")
        .groupBy(window_end(size))
        .agg(
            expr(f"approx_top_k(item_id, {max_items}, {num_counters})").alias(
                "frequent"
            ),
            count("*").alias("total_views"),
        )
    )
    items = frequent_items.selectExpr(
        "window_end", "inline(frequent) AS (item_id, cnt)", "total_views"
    )
    return items.filter(col("cnt") >= col("total_views") * (share - max_error))


def format_item_report(ranking: DataFrame) -> DataFrame:
    """Format each window of an item leaderboard as a text block for the operations report."""
    entry = format_string(_REPORT_ENTRY_FORMAT, "rank", "item_id", "cnt")
    return format_leaderboard_report(ranking, entry, _REPORT_SEPARATOR)

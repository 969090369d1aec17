"""Batch analyses of ad clicks.

The *cap* keeps the first ``max_clicks`` clicks per user, ad and UTC day and drops the rest. A user
who exceeds it is *blacklisted* for that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    least,
    lit,
    timestamp_seconds,
    when,
)

from shoptide.functions.times import HOUR, Seconds, epoch_to_date, window_end
from shoptide.operators.filters import filter_not_null
from shoptide.operators.graphs import find_k_core
from shoptide.operators.joins import as_of_join, lookup_join
from shoptide.operators.ranking import top_k
from shoptide.operators.sequences import EVENT_ORDER
from shoptide.operators.windows import SlidingWindows
from shoptide.plans.sales.analysis import get_placed_orders
from shoptide.plans.traffic.analysis import views

MAX_CLICKS = 100
WINDOW_SIZE = HOUR
WINDOW_SLIDE = 5

# Message template for blacklist warnings.
WARNING_TEMPLATE = "Click over {max_clicks} times today."


def clicks(ad_click: DataFrame) -> DataFrame:
    """Return clicks with a non-null user, ad and event time."""
    return filter_not_null(ad_click, "user_id", "ad_id", "epoch_s")


def _get_first_daily_clicks(ad_click: DataFrame, limit: int) -> DataFrame:
    dated_clicks = clicks(ad_click).select("*", epoch_to_date())
    return top_k(dated_clicks, ["user_id", "ad_id", "day"], EVENT_ORDER, limit)


def _count_daily_clicks(ad_click: DataFrame) -> DataFrame:
    return (
        clicks(ad_click)
        .groupBy(epoch_to_date(), "ad_id", "user_id")
        .agg(count("*").alias("clicks"))
    )


def build_blacklist_warnings(
    first_excess_clicks: DataFrame, max_clicks: int
) -> DataFrame:
    """Build a blacklist warning for each click that is the first to exceed the cap."""
    return first_excess_clicks.select(
        "user_id",
        "ad_id",
        timestamp_seconds("epoch_s").alias("ts"),
        lit(WARNING_TEMPLATE.format(max_clicks=max_clicks)).alias("msg"),
    )


def ad_click_cap(ad_click: DataFrame, *, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Return the clicks within the daily cap, applied in event order."""
    return _get_first_daily_clicks(ad_click, max_clicks).select(
        "seq",
        "user_id",
        "ad_id",
        "province",
        "city",
        timestamp_seconds("epoch_s").alias("ts"),
    )


def ad_blacklist(ad_click: DataFrame, *, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Return one warning per user, ad and day, at the first click over the cap in event order."""
    ranked = _get_first_daily_clicks(ad_click, max_clicks + 1)
    return build_blacklist_warnings(ranked.filter(col("rank") > max_clicks), max_clicks)


def ad_clicks_by_province(
    ad_click: DataFrame,
    *,
    max_clicks: int = MAX_CLICKS,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
) -> DataFrame:
    """Count clicks per province and sliding window, after applying the cap."""
    windows = SlidingWindows(size, slide)
    return windows.expand(
        windows.counts(_get_first_daily_clicks(ad_click, max_clicks), ["province"])
    )


def ad_fraud_summary(ad_click: DataFrame, *, max_clicks: int = MAX_CLICKS) -> DataFrame:
    """Count total, kept and dropped clicks, and total and blacklisted users, per ad and day."""
    capped_count = least("clicks", lit(max_clicks))
    return (
        _count_daily_clicks(ad_click)
        .groupBy("day", "ad_id")
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum(capped_count).alias("kept_count"),
            F.sum(col("clicks") - capped_count).alias("dropped_count"),
            count("*").alias("user_count"),
            count_if(col("clicks") > max_clicks).alias("blacklisted_users"),
        )
    )


def top_ads_by_province(
    ad_click: DataFrame,
    *,
    max_clicks: int = MAX_CLICKS,
    size: Seconds = HOUR,
    top: int = 3,
) -> DataFrame:
    """Return the most clicked ads per province and tumbling window, after applying the cap."""
    grouped = _get_first_daily_clicks(ad_click, max_clicks).groupBy(
        window_end(size), "province", "ad_id"
    )
    counts = grouped.agg(count("*").alias("cnt"))
    ranked = top_k(counts, ["window_end", "province"], [desc("cnt"), "ad_id"], top)
    return ranked.select("window_end", "province", "rank", "ad_id", "cnt")


def ad_order_attribution(
    ad_click: DataFrame,
    sub_order: DataFrame,
    *,
    max_clicks: int = MAX_CLICKS,
    lookback: Seconds = HOUR,
) -> DataFrame:
    """Attribute each order to the buyer's last click in the ``lookback`` window, if any.

    Clicks over the cap are ignored.
    """
    valid_clicks = _get_first_daily_clicks(ad_click, max_clicks).select(
        "user_id", "epoch_s", "seq", "ad_id"
    )
    orders = as_of_join(
        get_placed_orders(sub_order), valid_clicks, ["user_id"], lookback, "click"
    )
    return orders.selectExpr(
        "order_id",
        "user_id",
        "timestamp_seconds(epoch_s) AS order_ts",
        "click.ad_id",
        "timestamp_seconds(click.epoch_s) AS click_ts",
    )


def traffic_without_blacklisted(
    user_behavior: DataFrame, ad_click: DataFrame, *, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Count hourly page views and unique visitors, with and without users blacklisted that day."""
    blacklist = (
        _count_daily_clicks(ad_click)
        .filter(col("clicks") > max_clicks)
        .select("day", "user_id", lit(True).alias("is_blacklisted"))
        .distinct()
    )
    hourly_user_views = (
        views(user_behavior, "user_id")
        .groupBy(window_end(HOUR), epoch_to_date(), "user_id")
        .agg(count("*").alias("views"))
    )
    is_clean = col("is_blacklisted").isNull()
    return (
        hourly_user_views.join(blacklist, ["day", "user_id"], "left")
        .groupBy("window_end")
        .agg(
            F.sum("views").alias("pv"),
            count("*").alias("uv"),
            F.sum(when(is_clean, col("views")).otherwise(0)).alias("clean_pv"),
            count_if(is_clean).alias("clean_uv"),
        )
    )


def click_fraud_core(
    ad_click: DataFrame, *, min_clicks: int = 3, min_ads: int = 3, min_users: int = 3
) -> DataFrame:
    """Detect fraud rings of users who repeatedly click the same ads, even while under the cap.

    A user and an ad share an edge if the user clicked the ad at least ``min_clicks`` times. Returns
    the k-core of this bipartite graph: the largest set of edges in which every user has at least
    ``min_ads`` ads and every ad has at least ``min_users`` users.
    """
    counts = (
        clicks(ad_click)
        .groupBy("user_id", "ad_id")
        .agg(count("*").alias("click_count"))
    )
    edges = counts.filter(col("click_count") >= min_clicks)
    core = find_k_core(edges, {"user_id": min_ads, "ad_id": min_users})
    user_degrees = core.groupBy("user_id").agg(count("*").alias("user_ads"))
    ad_degrees = core.groupBy("ad_id").agg(count("*").alias("ad_users"))
    return lookup_join(
        lookup_join(core, user_degrees, ["user_id"], "inner"),
        ad_degrees,
        ["ad_id"],
        "inner",
    )

"""Analysis of late and out-of-order events in each feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from shoptide.functions.times import HOUR, Seconds, window_end
from shoptide.operators.filters import filter_not_null
from shoptide.operators.ordered import OrderedWindow


def late_event_audit(
    user_behavior: DataFrame,
    ad_click: DataFrame,
    login_event: DataFrame,
    order_event: DataFrame,
    receipt: DataFrame,
    *,
    delay: Seconds = 0,
    login_delay: Seconds = 5,
    size: Seconds = HOUR,
) -> DataFrame:
    """Count events beyond the allowed lateness and report the maximum lateness per feed and window.

    An event's lateness is the maximum event time among earlier arrivals minus its own event time.
    Use this to choose the ``delay`` of the streaming jobs.
    """
    feeds = {
        "user_behavior": user_behavior,
        "ad_click": ad_click,
        "login_event": login_event,
        "order_event": order_event,
        "receipt": receipt,
    }
    tagged_feeds = [
        filter_not_null(events, "epoch_s").select(
            lit(name).alias("feed"), "seq", "epoch_s"
        )
        for name, events in feeds.items()
    ]
    arrival_window = OrderedWindow.by(
        reduce(DataFrame.unionByName, tagged_feeds), ["feed"], ["seq"]
    )
    lateness = greatest(col("newest_s") - col("epoch_s"), lit(0))
    allowed_lateness = when(col("feed") == "login_event", login_delay).otherwise(delay)
    return (
        arrival_window.with_earlier_max("newest_s", "epoch_s")
        .rows.groupBy("feed", window_end(size))
        .agg(
            count("*").alias("event_count"),
            count_if(lateness > allowed_lateness).alias("late_count"),
            F.max(lateness).alias("max_behind_s"),
        )
    )

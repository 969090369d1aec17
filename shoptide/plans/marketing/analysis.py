"""App promotion metrics. Channels and behaviors match exactly, and nulls form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, timestamp_seconds, unix_seconds

from shoptide.functions.times import HOUR, Seconds, floor_div
from shoptide.operators.filters import filter_not_null
from shoptide.operators.sequences import funnel
from shoptide.operators.windows import SlidingWindows

WINDOW_SIZE = HOUR
WINDOW_SLIDE = 10
GROUP_KEYS = ("channel", "behavior")

# Labels for the grand total across all channels and behaviors.
_TOTAL_LABELS = {"channel": "app marketing", "behavior": "total"}

# A device's funnel stages in order, mapped to the behavior that triggers each one.
_FUNNEL_STAGES = {
    "clicked": "CLICK",
    "downloaded": "DOWNLOAD",
    "installed": "INSTALL",
    "uninstalled": "UNINSTALL",
}


def filter_promotion_events(marketing_event: DataFrame) -> DataFrame:
    """Return events with a non-null event time, excluding uninstalls."""
    events = filter_not_null(marketing_event, "epoch_ms").filter(
        "behavior IS DISTINCT FROM 'UNINSTALL'"
    )
    return events.withColumn("epoch_s", floor_div("epoch_ms", 1000)).drop(
        "user_id", "epoch_ms"
    )


def with_total_labels(events: DataFrame) -> DataFrame:
    """Replace each event's channel and behavior with the grand total labels."""
    return events.withColumns(
        {name: lit(label) for name, label in _TOTAL_LABELS.items()}
    )


def window_counts(counts: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Expand counts over window ranges to one row per window, with its start and end times."""
    window_start = timestamp_seconds(unix_seconds("window_end") - windows.size)
    return windows.expand(counts).select(
        window_start.alias("window_start"), "window_end", *GROUP_KEYS, "cnt"
    )


def marketing_by_channel(
    marketing_event: DataFrame,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
) -> DataFrame:
    """Count promotion events per channel, behavior and sliding window, excluding uninstalls."""
    windows = SlidingWindows(size, slide)
    return window_counts(
        windows.counts(filter_promotion_events(marketing_event), GROUP_KEYS), windows
    )


def marketing_total(
    marketing_event: DataFrame,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
) -> DataFrame:
    """Count all promotion events per sliding window, excluding uninstalls."""
    windows = SlidingWindows(size, slide)
    return window_counts(
        windows.counts(
            with_total_labels(filter_promotion_events(marketing_event)), GROUP_KEYS
        ),
        windows,
    )


def marketing_funnel(marketing_event: DataFrame) -> DataFrame:
    """Count devices per channel that reach each stage: click, download, install, uninstall."""
    device_stages = funnel(
        filter_not_null(marketing_event, "user_id", "epoch_ms"),
        keys=["channel", "user_id"],
        position=col("epoch_ms"),
        steps={
            stage: col("behavior") == behavior
            for stage, behavior in _FUNNEL_STAGES.items()
        },
    )
    stage_counts = device_stages.groupBy("channel").agg(
        *[count_if(stage).alias(stage) for stage in _FUNNEL_STAGES]
    )
    return stage_counts.withColumn("install_rate", col("installed") / col("clicked"))

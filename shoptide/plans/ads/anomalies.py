"""Anomaly detection for ad clicks, relative to the overall user population.

The model is the empirical distribution of several signals over all user-days. A user-day's
surprisal for a signal is the negative log of the fraction of user-days with at least that value,
and its anomaly score is the sum over signals (Li et al., "ECOD: unsupervised outlier detection
using empirical cumulative distribution functions", 2022). This needs no labels, and a few extreme
bots cannot skew the baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    floor,
    log,
    log2,
    struct,
    when,
)

from shoptide.functions.times import HOUR, MINUTE, epoch_to_date, floor_div
from shoptide.plans.ads.analysis import clicks

SIGNALS = (
    "click_count",
    "busiest_ad",
    "busiest_minute",
    "repeat_ads",
    "provinces",
    "active_hours",
)

# Minimum daily clicks by a user on one ad to count as deliberate repeat clicking.
_REPEAT_CLICKS = 3
# Values are grouped into log-scale bins about 9% wide, giving at most 505 bins per signal.
_BINS_PER_DOUBLING = 8


def user_days(ad_click: DataFrame) -> DataFrame:
    """Compute the :data:`SIGNALS` for each user and UTC day."""
    dimensions = {
        "ad_id": col("ad_id"),
        "minute": floor_div("epoch_s", MINUTE),
        "hour": floor_div("epoch_s", HOUR),
        "province": col("province"),
    }
    counts = (
        clicks(ad_click)
        .select(
            "user_id",
            epoch_to_date(),
            *[expr.alias(name) for name, expr in dimensions.items()],
        )
        .groupingSets(
            [["user_id", "day", name] for name in dimensions],
            "user_id",
            "day",
            *dimensions,
        )
        .agg(count("*").alias("clicks"))
    )
    clicks_per_ad = when(col("ad_id").isNotNull(), col("clicks"))
    clicks_per_minute = when(col("minute").isNotNull(), col("clicks"))
    return counts.groupBy("day", "user_id").agg(
        F.sum(clicks_per_ad).alias("click_count"),
        F.max(clicks_per_ad).alias("busiest_ad"),
        F.max(clicks_per_minute).alias("busiest_minute"),
        count_if(clicks_per_ad >= _REPEAT_CLICKS).alias("repeat_ads"),
        count("province").alias("provinces"),
        count("hour").alias("active_hours"),
    )


def _bin_signals(features: DataFrame) -> DataFrame:
    bin_index = floor(log2(col("value") + 1) * _BINS_PER_DOUBLING)
    return features.unpivot(features.columns, SIGNALS, "signal", "value").withColumn(
        "grade", bin_index
    )


def train_anomaly_model(features: DataFrame) -> DataFrame:
    """Compute the surprisal (``surprise``) per ``signal`` and bin (``grade``) over user-days."""
    histogram = (
        _bin_signals(features).groupBy("signal", "grade").agg(count("*").alias("days"))
    )
    signal_window = Window.partitionBy("signal")
    tail_count = F.sum("days").over(signal_window.orderBy(desc("grade")))
    surprisal = log(F.sum("days").over(signal_window) / tail_count)
    return histogram.select("signal", "grade", surprisal.alias("surprise"))


def score_user_days(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add an anomaly ``score`` and ``main_signal`` to the user-days ``model`` was trained on."""
    # Safe to broadcast: the model has one row per signal and bin, about 3,000 at most.
    scored_signals = _bin_signals(features).join(broadcast(model), ["signal", "grade"])
    return scored_signals.groupBy(*features.columns).agg(
        F.round(F.sum("surprise"), 6).alias("score"),
        F.max(struct("surprise", "signal"))["signal"].alias("main_signal"),
    )

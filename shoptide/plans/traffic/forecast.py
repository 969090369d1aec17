"""A seasonal forecast of each category's hourly page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
)

from shoptide.functions.times import DAY, HOUR, floor_div
from shoptide.plans.traffic.analysis import views

_HOURS_PER_DAY = DAY // HOUR
# Exponential decay factor: the weight of each day relative to the following day.
_DECAY = 0.7
# Above this many views in an hour, a category's own mean outweighs the shop-wide seasonality.
_SMOOTHING_PRIOR_VIEWS = 200.0


def _compute_daily_profile(history: DataFrame, cutoff: int) -> DataFrame:
    """Compute weighted mean ``views`` per category and ``slot`` (hour of day relative to the cutoff).

    A partially recorded day is weighted by its number of hours with views, and contributes only to
    the slots from the first of those hours to the last.
    """
    hourly_views = history.groupBy(
        "category_id",
        floor_div(cutoff - 1 - col("epoch_s"), DAY).alias("age"),
        floor_div(pmod(col("epoch_s") - cutoff, lit(DAY)), HOUR).alias("slot"),
    ).agg(count("*").alias("views"))
    daily_coverage = hourly_views.groupBy("age").agg(
        count_distinct("slot").alias("hours"),
        sequence(F.min("slot"), F.max("slot")).alias("recorded"),
    )
    weight = F.pow(
        _DECAY, col("age") - daily_coverage.agg(F.min("age")).scalar()
    ) * col("hours")
    weights = daily_coverage.select(
        "age", explode("recorded").alias("slot"), weight.alias("weight")
    )
    normalized_weight = try_divide(
        "weight", F.sum("weight").over(Window.partitionBy("slot"))
    )
    weighted_views = hourly_views.join(
        weights.withColumn("share", normalized_weight), ["age", "slot"]
    )
    return weighted_views.groupBy("category_id", "slot").agg(
        expr("sum(views * share)").alias("views")
    )


def category_view_forecast(
    user_behavior: DataFrame, *, cutoff: int, hours: int = 12
) -> DataFrame:
    """Forecast hourly page views per category for ``hours`` hours from ``cutoff`` (Unix seconds).

    A category's daily volume is distributed using the shop-wide hourly seasonality, which is far
    less noisy than its own. For hours of the day with enough views, its own mean dominates.
    All history is used, with recent days weighted most. Events at or after the cutoff are excluded.
    """
    history = views(user_behavior, "category_id").filter(col("epoch_s") < cutoff)
    daily_profile = _compute_daily_profile(history, cutoff)
    grid = (
        history.select("category_id")
        .distinct()
        .withColumn("slot", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
        .join(daily_profile, ["category_id", "slot"], "left")
        .fillna({"views": 0.0})
    )
    shop_profile = daily_profile.groupBy("slot").agg(F.sum("views").alias("shop_views"))
    by_category = Window.partitionBy("category_id")
    seasonal_share = try_divide("shop_views", F.sum("shop_views").over(by_category))
    # The shop profile has one row per hour of the day, so it is small enough to broadcast.
    baseline = grid.join(broadcast(shop_profile), "slot", "left").withColumn(
        "expected",
        coalesce(F.sum("views").over(by_category) * seasonal_share, lit(0.0)),
    )
    category_factor = (col("views") + _SMOOTHING_PRIOR_VIEWS) / (
        col("expected") + _SMOOTHING_PRIOR_VIEWS
    )
    hours_ahead = sequence(col("slot") + 1, lit(hours), lit(_HOURS_PER_DAY))
    return (
        baseline.filter(col("slot") < hours)
        .withColumn("ahead", explode(hours_ahead))
        .select(
            timestamp_seconds(cutoff + col("ahead").cast("bigint") * HOUR).alias(
                "window_end"
            ),
            "category_id",
            (col("expected") * category_factor).alias("forecast_pv"),
        )
    )

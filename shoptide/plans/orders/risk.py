"""Logistic regression model that predicts payment timeouts for new orders."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, timestamp_seconds, when

from shoptide.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SHOP_UTC_OFFSET,
    Seconds,
    floor_div,
)
from shoptide.operators.filters import filter_not_null
from shoptide.operators.joins import lookup_join
from shoptide.plans.orders.analysis import aggregate_order_times, pay_status

# Time from order creation to scoring. Later order lines are excluded to avoid data leakage.
_SCORING_DELAY = MINUTE
# Baseline for normalizing order amounts, also imputed when the amount is unknown.
_TYPICAL_AMOUNT = 10_000

# SQL expression for each model feature. String features are treated as categorical.
_FEATURES = {
    "log_amount": f"coalesce(ln(amount / {_TYPICAL_AMOUNT}), 0)",
    "log_lines": "log1p(coalesce(lines, 0))",
    "log_units": "log1p(greatest(units, 0))",
    "has_amount": "CAST((amount > 0) IS TRUE AS STRING)",
    "is_new": "CAST(is_new_order AS STRING)",
    "site": "CAST(site_id AS STRING)",
    "part_of_day": f"CAST(pmod(create_s + {SHOP_UTC_OFFSET}, {DAY}) DIV {6 * HOUR} AS STRING)",
}
_NUM_HASHED_FEATURES = 1 << 12
# Total L2 penalty over the training set. Its effect shrinks with more data, slowest for rare sites.
_REGULARIZATION_STRENGTH = 8.0


def order_features(
    order_event: DataFrame, sub_order: DataFrame, cutoff: int, timeout: Seconds
) -> DataFrame:
    """Build point-in-time features for each created order, as of one minute after creation.

    The ``timed_out`` label is 0 or 1 if the outcome was known at ``cutoff`` (epoch seconds), and
    null for later orders. Payments at or after the cutoff are ignored.
    """
    eligible_events = order_event.filter(
        (col("event_type") == "create") | (col("epoch_s") < cutoff)
    )
    orders = filter_not_null(aggregate_order_times(eligible_events), "create_s")
    lines_before_scoring = lookup_join(
        filter_not_null(sub_order, "order_id", "epoch_ms"),
        orders.drop("pay_s"),
        ["order_id"],
        "inner",
    ).filter(floor_div("epoch_ms", 1000) < col("create_s") + _SCORING_DELAY)
    order_totals = lines_before_scoring.groupBy("order_id").agg(
        F.sum(col("price").cast("double") * col("quantity")).alias("amount"),
        F.sum(col("quantity").cast("double")).alias("units"),
        count("*").alias("lines"),
        F.max("is_new_order").alias("is_new_order"),
        min_by("site_id", "seq").alias("site_id"),
    )
    timed_out = (pay_status(timeout) != "paid").cast("double")
    return orders.join(order_totals, "order_id", "left").select(
        "order_id",
        "create_s",
        when(col("create_s") + timeout <= cutoff, timed_out).alias("timed_out"),
        *[expr(expression).alias(name) for name, expression in _FEATURES.items()],
    )


def _hash_features(features: DataFrame) -> DataFrame:
    """Hash features into a vector. No vocabulary is fitted, so new sites need no special case."""
    hasher = FeatureHasher(
        inputCols=list(_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(features)


def train(features: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the labeled orders."""
    # Add one row with null features per class as a prior, so that a small training set neither
    # yields probabilities of 0 or 1 nor fails to fit.
    prior_rows = features.sparkSession.range(0, 2, 1, 1).selectExpr(
        "CAST(id AS DOUBLE) AS timed_out"
    )
    training_data = filter_not_null(features, "timed_out").unionByName(
        prior_rows, allowMissingColumns=True
    )
    estimator = LogisticRegression(
        labelCol="timed_out",
        regParam=_REGULARIZATION_STRENGTH / training_data.count(),
        standardization=False,
        tol=1e-3,
    )
    return estimator.fit(_hash_features(training_data))


def score(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    """Return each order's predicted timeout probability as ``risk``."""
    return model.transform(_hash_features(features)).select(
        "order_id",
        timestamp_seconds("create_s").alias("create_ts"),
        vector_to_array("probability")[1].alias("risk"),
    )

"""User profiles aggregated from all feeds that identify a user."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    timestamp_seconds,
    when,
)

from shoptide.operators.filters import filter_not_null
from shoptide.plans.sales.analysis import get_valid_order_lines

_SUM_COLUMNS = (
    "pv",
    "cart_count",
    "buy_count",
    "click_count",
    "login_fail_count",
    "gmv",
)


def shopper_profile(
    user_behavior: DataFrame,
    ad_click: DataFrame,
    login_event: DataFrame,
    sub_order: DataFrame,
) -> DataFrame:
    """Summarize each user's first and last activity, browsing, ad clicks, failed logins and purchases.

    The feeds are unioned rather than joined. Pre-aggregating by user and category or order yields
    both the top category and the distinct order count, and reduces a crawler's rows before any
    shuffle.
    """
    feeds = [
        user_behavior.selectExpr(
            "user_id",
            "epoch_s",
            "IF(behavior = 'pv', category_id, NULL) AS category_id",
            "INT(behavior = 'pv') AS pv",
            "INT(behavior = 'cart') AS cart_count",
            "INT(behavior = 'buy') AS buy_count",
        ),
        ad_click.selectExpr("user_id", "epoch_s", "1 AS click_count"),
        login_event.selectExpr(
            "user_id", "epoch_s", "INT(event_type = 'fail') AS login_fail_count"
        ),
        get_valid_order_lines(sub_order, utc_offset=0).selectExpr(
            "user_id", "epoch_s", "order_id", "price * quantity AS gmv"
        ),
    ]
    events = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feeds)
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in _SUM_COLUMNS]
    partial_aggregates = (
        filter_not_null(events, "user_id", "epoch_s")
        .groupBy("user_id", "category_id", "order_id")
        .agg(
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
            *sum_exprs,
        )
    )
    category_sort_key = when(
        col("category_id").isNotNull(), struct(-col("pv"), "category_id")
    )
    *browsing_counts, click_count, login_fail_count, gmv = sum_exprs
    return partial_aggregates.groupBy("user_id").agg(
        timestamp_seconds(F.min("first_s")).alias("first_ts"),
        timestamp_seconds(F.max("last_s")).alias("last_ts"),
        *browsing_counts,
        min_by("category_id", category_sort_key).alias("top_category_id"),
        click_count,
        login_fail_count,
        count("order_id").alias("order_count"),
        gmv,
    )

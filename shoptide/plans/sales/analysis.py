"""Sales metrics aggregated from order lines by day in the shop's local time zone.

Lines are included regardless of status or sign. Amounts are integers in minor currency units.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    grouping,
    lit,
    min_by,
    timestamp_seconds,
    unix_date,
    when,
)

from shoptide.functions.times import (
    DAY,
    SHOP_UTC_OFFSET,
    Seconds,
    epoch_to_date,
    floor_div,
)
from shoptide.operators.filters import filter_not_null
from shoptide.operators.ranking import top_k
from shoptide.plans.orders.analysis import (
    PAYMENT_TIMEOUT,
    aggregate_order_times,
    pay_status,
)
from shoptide.sources.order_messages import SALE_COLUMNS

TOP_N = 10

_TOTAL_COLUMNS = ("order_count", "sub_order_count", "quantity_sum", "gmv")
# The output GMV column for each order status.
_GMV_COLUMN_BY_STATUS = {
    "paid": "paid_gmv",
    "paid_late": "late_gmv",
    "timeout": "timeout_gmv",
    "missing_create": "unknown_gmv",
}


def get_valid_order_lines(sub_order: DataFrame, utc_offset: Seconds) -> DataFrame:
    """Drop order lines with nulls in required columns, then add ``epoch_s`` and local ``day``."""
    order_lines = filter_not_null(sub_order, *SALE_COLUMNS).withColumn(
        "epoch_s", floor_div("epoch_ms", 1000)
    )
    return order_lines.select("*", epoch_to_date("epoch_s", utc_offset))


def line_aggregates() -> list[Column]:
    """Return the additive aggregate expressions for order lines."""
    return [
        count("*").alias("sub_order_count"),
        F.sum("quantity").alias("quantity_sum"),
        F.sum(col("price") * col("quantity")).alias("gmv"),
    ]


def _sum_columns(column_names: Sequence[str]) -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in column_names]


def _day_start(utc_offset: Seconds) -> Column:
    start_epoch_s = unix_date("day").cast("bigint") * DAY - utc_offset
    return timestamp_seconds(start_epoch_s).alias("window_start")


def get_placed_orders(sub_order: DataFrame) -> DataFrame:
    """Return one row per order with the ``user_id`` and ``epoch_s`` of its earliest line."""
    order_lines = filter_not_null(sub_order, "order_id", "user_id", "epoch_ms")
    first_lines = top_k(order_lines, ["order_id"], ["epoch_ms", "seq"], 1)
    return first_lines.select(
        "order_id", "user_id", floor_div("epoch_ms", 1000).alias("epoch_s")
    )


def add_site_totals(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge partial totals per day and site, keeping the site name with the lowest ``name_seq``."""
    partial_totals = first.unionByName(second, allowMissingColumns=True)
    return partial_totals.groupBy("day", "site_id").agg(
        min_by("site_name", "name_seq").alias("site_name"),
        F.min("name_seq").alias("name_seq"),
        *_sum_columns(_TOTAL_COLUMNS),
    )


def site_totals(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate totals per day and site. ``orders`` must be deduplicated within each group."""
    name_seq = F.min(when(col("site_name").isNotNull(), col("seq"))).alias("name_seq")
    return add_site_totals(
        order_lines.groupBy("day", "site_id", "site_name").agg(
            name_seq, *line_aggregates()
        ),
        orders.groupBy("day", "site_id").agg(count("*").alias("order_count")),
    )


def format_sales_dashboard(totals: DataFrame, utc_offset: Seconds) -> DataFrame:
    """Format :func:`site_totals` for display, with the start of the day as the first column."""
    return totals.select(
        _day_start(utc_offset), "site_id", "site_name", *_TOTAL_COLUMNS
    )


def aggregate_daily_site_totals(sub_order: DataFrame, utc_offset: Seconds) -> DataFrame:
    """Compute :func:`site_totals` from stored lines, counting each order once per site and day."""
    order_lines = get_valid_order_lines(sub_order, utc_offset)
    return site_totals(
        order_lines, order_lines.select("day", "site_id", "order_id").distinct()
    )


def site_daily_gmv(
    sub_order: DataFrame, *, utc_offset: Seconds = SHOP_UTC_OFFSET
) -> DataFrame:
    """Return the distinct order count, line count, units sold and GMV per site and local day."""
    return format_sales_dashboard(
        aggregate_daily_site_totals(sub_order, utc_offset), utc_offset
    )


def site_gmv_running(
    sub_order: DataFrame, *, utc_offset: Seconds = SHOP_UTC_OFFSET
) -> DataFrame:
    """Compute running totals per site and local day, with one row for each second that has sales.

    Lines are pre-aggregated per second, so a window partition holds at most 86,400 rows. Each order
    is counted in the second of its earliest line.
    """
    order_lines = get_valid_order_lines(sub_order, utc_offset)
    group_keys = ["day", "site_id", "epoch_s"]
    new_orders = order_lines.groupBy("day", "site_id", "order_id").agg(
        F.min("epoch_s").alias("epoch_s"), lit(1).alias("order_count")
    )
    increments = order_lines.selectExpr(
        *group_keys,
        "1 AS sub_order_count",
        "quantity AS quantity_sum",
        "price * quantity AS gmv",
    ).unionByName(new_orders, allowMissingColumns=True)
    cumulative_window = (
        Window.partitionBy("day", "site_id")
        .orderBy("epoch_s")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        increments.groupBy(*group_keys)
        .agg(*_sum_columns(_TOTAL_COLUMNS))
        .select(
            _day_start(utc_offset),
            "site_id",
            timestamp_seconds("epoch_s").alias("second_ts"),
            *[
                F.sum(name).over(cumulative_window).alias(name)
                for name in _TOTAL_COLUMNS
            ],
        )
    )


def gmv_rollup(
    sub_order: DataFrame, *, utc_offset: Seconds = SHOP_UTC_OFFSET
) -> DataFrame:
    """Roll up daily sales by warehouse, city, site and total. Orders count once per ``level``."""
    location_columns = ["site_id", "city_id", "warehouse_id"]
    level = (
        when(grouping("site_id") == 1, "total")
        .when(grouping("city_id") == 1, "site")
        .when(grouping("warehouse_id") == 1, "city")
        .otherwise("warehouse")
    )
    order_totals = (
        get_valid_order_lines(sub_order, utc_offset)
        .groupingSets(
            [
                ["day", "order_id", *location_columns[:depth]]
                for depth in range(len(location_columns) + 1)
            ],
            *["day", "order_id", *location_columns],
        )
        .agg(level.alias("level"), lit(1).alias("order_count"), *line_aggregates())
    )
    return order_totals.groupBy("day", "level", *location_columns).agg(
        *_sum_columns(_TOTAL_COLUMNS)
    )


def site_paid_gmv(
    sub_order: DataFrame,
    order_event: DataFrame,
    *,
    timeout: Seconds = PAYMENT_TIMEOUT,
    utc_offset: Seconds = SHOP_UTC_OFFSET,
) -> DataFrame:
    """Break down each site's daily GMV into paid on time, paid late, timed out and unknown."""
    lines_by_order = get_valid_order_lines(sub_order, utc_offset).groupBy(
        "day", "site_id", "order_id"
    )
    orders_with_times = lines_by_order.agg(*line_aggregates()).join(
        aggregate_order_times(order_event), "order_id", "left"
    )
    status_aggregates = [
        F.sum(when(col("status") == status, col("gmv")).otherwise(0)).alias(name)
        for status, name in _GMV_COLUMN_BY_STATUS.items()
    ]
    orders_by_site = orders_with_times.select("*", pay_status(timeout)).groupBy(
        "day", "site_id"
    )
    return orders_by_site.agg(F.sum("gmv").alias("gmv"), *status_aggregates)


def best_sellers(product_totals: DataFrame, top: int) -> DataFrame:
    """Return the top products by units sold per day and site, breaking ties by lowest id."""
    sort_columns = [desc("quantity_sum"), "merchandise_id"]
    ranked = top_k(product_totals, ["day", "site_id"], sort_columns, top)
    return ranked.select(
        "day", "site_id", "rank", "merchandise_id", "quantity_sum", "gmv"
    )


def top_merchandise(
    sub_order: DataFrame, *, top: int = TOP_N, utc_offset: Seconds = SHOP_UTC_OFFSET
) -> DataFrame:
    """Aggregate order lines and return the top products by units sold per site and local day."""
    order_lines = filter_not_null(
        get_valid_order_lines(sub_order, utc_offset), "merchandise_id"
    )
    lines_by_product = order_lines.groupBy("day", "site_id", "merchandise_id")
    return best_sellers(lines_by_product.agg(*line_aggregates()), top)

"""Sales queries that run with default settings over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.sales import analysis, current_lines, jobs
from shoptide.session import new_work_dir
from shoptide.sources.feeds import ORDER_EVENT, SUB_ORDER
from shoptide.sources.inputs import load, table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def _get_job_paths(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    return table_path(data_dir, table), new_work_dir(spark, "sales")


def site_daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, lines, units and GMV per site and shop-local day from the JSON messages."""
    paths = _get_job_paths(spark, data_dir, "sub_order_message")
    return jobs.site_daily_gmv(spark, *paths, pace=UNTIL_CLOSED)


def site_gmv_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same metrics as :func:`site_daily_gmv`, using processing time."""
    paths = _get_job_paths(spark, data_dir, "sub_order_message")
    return jobs.site_gmv_wall_clock(spark, *paths, pace=UNTIL_CLOSED)


def top_merchandise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold per site and shop-local day."""
    return jobs.top_merchandise(
        spark, *_get_job_paths(spark, data_dir, "sub_order"), pace=UNTIL_CLOSED
    )


def site_daily_gmv_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily sales per site from the stored order lines."""
    return jobs.site_daily_gmv_backfill(
        spark, *_get_job_paths(spark, data_dir, "sub_order")
    )


def sub_order_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the messages into the stored order lines and return the latest version of each line."""
    stored_path = table_path(data_dir, "sub_order")
    messages_path, output = _get_job_paths(spark, data_dir, "sub_order_message")
    return current_lines.sub_order_merge(spark, stored_path, messages_path, output)


def site_gmv_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's intraday running totals at one-second granularity."""
    return analysis.site_gmv_running(load(spark, data_dir, SUB_ORDER))


def gmv_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily sales by warehouse, city and site, with a shop-wide total."""
    return analysis.gmv_rollup(load(spark, data_dir, SUB_ORDER))


def site_paid_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's daily sales by payment status."""
    lines = load(spark, data_dir, SUB_ORDER)
    events = load(spark, data_dir, ORDER_EVENT)
    return analysis.site_paid_gmv(lines, events)

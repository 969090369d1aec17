"""Traffic queries that run with default settings over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.holdout import CUTOFF
from shoptide.plans.traffic import analysis, forecast, jobs, loads
from shoptide.session import new_work_dir
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.inputs import load, table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "user_behavior"), new_work_dir(spark, "traffic")


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour."""
    return jobs.page_views(spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED)


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact unique visitor count per hour."""
    return jobs.unique_visitors(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique visitors per hour using a bitmap."""
    return jobs.unique_visitors_bitmap(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and estimate unique visitors per hour."""
    return jobs.unique_visitors_approx(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def unique_visitors_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running visitor count at each user's first view of the hour."""
    return jobs.unique_visitors_running(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def unique_visitors_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors over one-hour windows sliding every five minutes."""
    return analysis.unique_visitors_sliding(load(spark, data_dir, USER_BEHAVIOR))


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, new and retained visitors per shop-local day."""
    return analysis.daily_visitors(load(spark, data_dir, USER_BEHAVIOR))


def category_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly page views and unique visitors per category in three incremental loads."""
    return loads.category_traffic_upsert(
        spark, *_get_job_paths(spark, data_dir), loads=3
    )


def visitor_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily unique visitors by category and in total from stored hourly sketches."""
    return jobs.visitor_rollup_approx(spark, *_get_job_paths(spark, data_dir))


def new_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate first-time visitors per shop-local day using a Bloom filter."""
    return jobs.new_visitors_approx(spark, *_get_job_paths(spark, data_dir))


def category_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's page views for the twelve hours after the cutoff."""
    return forecast.category_view_forecast(
        load(spark, data_dir, USER_BEHAVIOR), cutoff=CUTOFF
    )

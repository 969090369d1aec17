"""Item leaderboard queries that run with default settings against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.items import analysis, jobs
from shoptide.session import new_work_dir
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.inputs import load, table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per one-hour window, sliding every five minutes."""
    source = table_path(data_dir, "user_behavior")
    return jobs.hot_items(
        spark, source, new_work_dir(spark, "hot_items"), pace=UNTIL_CLOSED
    )


def hot_items_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the :func:`hot_items` leaderboard directly from raw CSV lines."""
    source = f"raw:{table_path(data_dir, 'feed_line')}"
    return jobs.hot_items(
        spark, source, new_work_dir(spark, "hot_items"), pace=UNTIL_CLOSED
    )


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's three most viewed items as a text block."""
    source = table_path(data_dir, "user_behavior")
    return jobs.hot_items_report(spark, source, new_work_dir(spark, "item_reports"))


def hot_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full leaderboard history into daily partitions, then recompute it in place."""
    source = table_path(data_dir, "user_behavior")
    output = new_work_dir(spark, "item_history")
    jobs.hot_items_backfill(spark, source, output)
    return jobs.hot_items_backfill(spark, source, output)


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's three most viewed items per one-hour window (five-minute slide)."""
    return analysis.hot_items_by_category(load(spark, data_dir, USER_BEHAVIOR))


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by hour-over-hour view growth, at five-minute intervals."""
    return analysis.trending_items(load(spark, data_dir, USER_BEHAVIOR))


def hot_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items with at least 1% of an hour's views, using a frequent-items sketch."""
    return analysis.hot_items_approx(load(spark, data_dir, USER_BEHAVIOR))

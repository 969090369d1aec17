"""URL ranking queries that run against a data directory with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.urls import analysis, jobs
from shoptide.session import new_work_dir
from shoptide.sources.feeds import REQUEST
from shoptide.sources.inputs import read_stored, table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored(
        spark, f"raw:{table_path(data_dir, 'access_log')}", REQUEST
    ).accepted


def hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested URLs per ten-minute window, sliding every five seconds."""
    source = table_path(data_dir, "access_log")
    return jobs.hot_urls(
        spark, source, new_work_dir(spark, "hot_urls"), pace=UNTIL_CLOSED
    )


def hot_urls_revised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`hot_urls`, but emit rankings immediately and update them on late requests."""
    source = table_path(data_dir, "access_log")
    return jobs.hot_urls_revised(
        spark, source, new_work_dir(spark, "hot_urls"), pace=UNTIL_CLOSED
    )


def hot_urls_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a text report of the five most requested URLs in each window."""
    source = table_path(data_dir, "access_log")
    return jobs.hot_urls_report(spark, source, new_work_dir(spark, "url_reports"))


def url_ranking_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all requested URLs in each ten-minute window."""
    return analysis.url_ranking_full(_read_requests(spark, data_dir))


def hot_urls_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the URL ranking with windows that accept requests up to 61 seconds late."""
    return analysis.hot_urls_allowed_lateness(_read_requests(spark, data_dir))


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most requested pages per hour, excluding static assets."""
    return analysis.hot_pages(_read_requests(spark, data_dir))

"""App promotion queries that run with default settings against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.marketing import analysis, jobs
from shoptide.session import new_work_dir
from shoptide.sources.feeds import MARKETING_EVENT
from shoptide.sources.inputs import load, table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "marketing_event"), new_work_dir(spark, "marketing")


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count promotion events per channel, behavior and one-hour window (ten-second slide)."""
    return jobs.marketing_by_channel(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all promotion events per one-hour window (ten-second slide)."""
    return jobs.marketing_total(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per channel at each funnel stage, from click to uninstall."""
    return analysis.marketing_funnel(load(spark, data_dir, MARKETING_EVENT))

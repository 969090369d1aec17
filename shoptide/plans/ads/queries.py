"""Ad queries that run with default settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.ads import analysis, jobs
from shoptide.session import new_work_dir
from shoptide.sources.feeds import AD_CLICK, SUB_ORDER, USER_BEHAVIOR
from shoptide.sources.inputs import load, table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "ad_click"), new_work_dir(spark, "ads")


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count capped clicks per province over a one-hour window that slides every five seconds."""
    return jobs.ad_clicks_by_province(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each user who clicks one ad more than 100 times in a day."""
    return jobs.ad_blacklist(spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED)


def ad_click_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 clicks per user, ad and day."""
    return jobs.ad_click_cap(spark, *_get_job_paths(spark, data_dir))


def ad_click_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click anomaly score and the most anomalous feature per user and day."""
    return jobs.ad_click_anomaly_scores(spark, *_get_job_paths(spark, data_dir))


def ad_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count kept clicks, dropped clicks and blacklisted users per day and ad."""
    return analysis.ad_fraud_summary(load(spark, data_dir, AD_CLICK))


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ads by capped clicks per province and hour."""
    return analysis.top_ads_by_province(load(spark, data_dir, AD_CLICK))


def ad_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the buyer's last capped ad click in the preceding hour."""
    return analysis.ad_order_attribution(
        load(spark, data_dir, AD_CLICK), load(spark, data_dir, SUB_ORDER)
    )


def traffic_without_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views and visitors with and without blacklisted users."""
    return analysis.traffic_without_blacklisted(
        load(spark, data_dir, USER_BEHAVIOR), load(spark, data_dir, AD_CLICK)
    )


def click_fraud_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of users who repeatedly click the same ads."""
    return analysis.click_fraud_core(load(spark, data_dir, AD_CLICK))

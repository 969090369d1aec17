"""Login attack queries that run with default settings against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.logins import analysis, jobs
from shoptide.session import new_work_dir
from shoptide.sources.feeds import LOGIN_EVENT, SUB_ORDER
from shoptide.sources.inputs import load, table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "login_event"), new_work_dir(spark, "logins")


def login_fail_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a user fails twice in a row in arrival order, less than two seconds apart."""
    return jobs.login_fail_consecutive(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def login_fail_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a user fails twice in a row in event-time order, less than two seconds apart."""
    return jobs.login_fail_pattern(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def login_fail_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on bursts of at least two failures spanning at most two seconds."""
    return jobs.login_fail_burst(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def login_fail_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on IPs with failed logins on at least five accounts in a ten-minute window."""
    return jobs.login_fail_by_ip(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def login_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts for all three failure rules from the stored login history."""
    return jobs.login_alerts_backfill(spark, *_get_job_paths(spark, data_dir))


def account_takeover_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders placed up to an hour after a successful login that directly followed an alert."""
    return analysis.account_takeover_orders(
        load(spark, data_dir, LOGIN_EVENT), load(spark, data_dir, SUB_ORDER)
    )


def login_attack_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster attacked accounts by shared attacker IPs."""
    return analysis.login_attack_clusters(load(spark, data_dir, LOGIN_EVENT))

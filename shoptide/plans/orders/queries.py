"""Order queries that run with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.holdout import CUTOFF
from shoptide.plans.orders import analysis, jobs
from shoptide.session import new_work_dir
from shoptide.sources.feeds import ORDER_EVENT
from shoptide.sources.inputs import load, table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "order_event"), new_work_dir(spark, "orders")


def order_timeout_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each create event was followed by a payment within 15 minutes."""
    return jobs.order_timeout_pattern(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def order_pay_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as paid, paid late, never paid, or paid without a create event."""
    return jobs.order_pay_status(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def order_timeout_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each created order as paid or timed out at its 15-minute deadline."""
    return jobs.order_timeout_warning(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def order_status_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with their event times, payment delay and status."""
    return jobs.order_status_backfill(spark, *_get_job_paths(spark, data_dir))


def order_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders paid on time, paid late and never paid, per creation hour."""
    return analysis.order_timeout_rate(load(spark, data_dir, ORDER_EVENT))


def pay_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and tail quantiles of the delay from creation to payment."""
    return analysis.pay_delay_quantiles_approx(load(spark, data_dir, ORDER_EVENT))


def order_timeout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the payment timeout probability of each order created at or after the cutoff."""
    order_event_path, output_dir = _get_job_paths(spark, data_dir)
    sub_order_path = table_path(data_dir, "sub_order")
    return jobs.order_timeout_risk(
        spark, order_event_path, sub_order_path, output_dir, cutoff=CUTOFF
    )

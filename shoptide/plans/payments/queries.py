"""Reconciliation queries that run with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.payments import analysis, jobs
from shoptide.session import new_work_dir
from shoptide.sources.feeds import ORDER_EVENT, RECEIPT
from shoptide.sources.inputs import load, table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def _get_job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    input_paths = table_path(data_dir, "order_event"), table_path(data_dir, "receipt")
    return *input_paths, new_work_dir(spark, "payments")


def tx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to receipts within five seconds, keeping unmatched rows from both sides."""
    return jobs.tx_reconcile(spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED)


def tx_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to all receipts with the same transaction id within five seconds."""
    return jobs.tx_interval_join(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def tx_match_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments and receipts one-to-one."""
    return jobs.tx_match_one_to_one(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def pay_channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly share of each channel's receipts matched within five seconds."""
    return jobs.pay_channel_health(
        spark, *_get_job_paths(spark, data_dir), pace=UNTIL_CLOSED
    )


def tx_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored payments and receipts with no match within five seconds."""
    return jobs.tx_unmatched(spark, *_get_job_paths(spark, data_dir))


def tx_reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and receipts per transaction id, with no time constraint."""
    return analysis.tx_reconcile_by_id(
        load(spark, data_dir, ORDER_EVENT), load(spark, data_dir, RECEIPT)
    )


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's amount, transaction counts and settlement status."""
    input_paths = [
        table_path(data_dir, table) for table in ("order_event", "receipt", "sub_order")
    ]
    return jobs.order_settlement(spark, *input_paths, new_work_dir(spark, "settlement"))

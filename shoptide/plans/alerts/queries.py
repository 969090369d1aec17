"""Alert query that runs with default settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.alerts import jobs
from shoptide.session import new_work_dir
from shoptide.sources.inputs import table_path
from shoptide.streaming.pace import UNTIL_CLOSED


def risk_alert_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all login, click-fraud and order-timeout alerts and read them back from the topic."""
    input_paths = [
        table_path(data_dir, table)
        for table in ("login_event", "ad_click", "order_event")
    ]
    return jobs.risk_alert_topic(
        spark, *input_paths, new_work_dir(spark, "alerts"), pace=UNTIL_CLOSED
    )

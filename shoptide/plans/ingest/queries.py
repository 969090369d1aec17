"""Ingest queries that run with default settings against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.ingest import analysis, jobs
from shoptide.session import new_work_dir
from shoptide.sources.feeds import LINE_FEEDS
from shoptide.sources.inputs import load, table_path
from shoptide.sources.topics import FolderTopic


def _ingest(spark: SparkSession, data_dir: str, table: str, feed: str) -> DataFrame:
    return jobs.ingest(
        spark, table_path(data_dir, table), new_work_dir(spark, "ingest"), feed=feed
    )


def ingest_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid user behavior lines into a typed table."""
    return _ingest(spark, data_dir, "feed_line", "user_behavior")


def ingest_ad_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid ad click lines into a typed table."""
    return _ingest(spark, data_dir, "feed_line", "ad_click")


def ingest_login_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid login event lines into a typed table."""
    return _ingest(spark, data_dir, "feed_line", "login_event")


def ingest_order_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid order event lines into a typed table."""
    return _ingest(spark, data_dir, "feed_line", "order_event")


def ingest_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid payment receipt lines into a typed table."""
    return _ingest(spark, data_dir, "feed_line", "receipt")


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid access log lines into a typed table of requests."""
    return _ingest(spark, data_dir, "access_log", "request")


def ingest_sub_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid JSON sub-order messages into a typed, deduplicated table."""
    return _ingest(spark, data_dir, "sub_order_message", "sub_order")


def behavior_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored behavior events to a folder-backed topic and return its messages."""
    source = table_path(data_dir, "user_behavior")
    output = new_work_dir(spark, "publish")
    topic = FolderTopic(f"{output}/topics", jobs.BEHAVIOR_TOPIC)
    jobs.behavior_topic_publish(
        spark, source, output, broker=topic.folder, topic=topic.name
    )
    return topic.messages(spark).drop("key")


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late event count and maximum lateness per feed and hour."""
    tables = {feed.name: load(spark, data_dir, feed) for feed in LINE_FEEDS}
    return analysis.late_event_audit(**tables)

"""Streaming job that publishes login, click-fraud and order alerts to one topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from shoptide.functions.times import Seconds
from shoptide.operators.sequences import ARRIVAL_ORDER
from shoptide.plans.ads import analysis as ads
from shoptide.plans.ads.jobs import drop_late_clicks, daily_quota
from shoptide.plans.logins import analysis as logins
from shoptide.plans.logins.jobs import with_previous_failures
from shoptide.plans.orders import analysis as orders
from shoptide.plans.orders.jobs import read_watermarked_events
from shoptide.sources.feeds import LOGIN_EVENT
from shoptide.sources.topics import topic_on
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import (
    UNTIL_CAUGHT_UP,
    LONG_WAIT_SECONDS,
    SHORT_WAIT_SECONDS,
    Pace,
)
from shoptide.streaming.stateful import buffer_until_watermark, resolve_follow_ups

MESSAGES_SCHEMA = "seq bigint, key string, value string"


def _append_alerts(
    batch: MicroBatch, alert_type: str, events: DataFrame, key: str, text: str
) -> None:
    value = concat_ws(",", lit(alert_type), "seq", key, "epoch_s", lit(text))
    messages = events.select(
        "seq", col(key).cast("string").alias("key"), value.alias("value")
    )
    batch.append(**{f"alerts/{alert_type}": messages})


def risk_alert_topic(
    spark: SparkSession,
    login_event: str,
    ad_click: str,
    order_event: str,
    output: str,
    *,
    broker: str | None = None,
    topic: str = "risk_alerts",
    within: Seconds = logins.WITHIN_SECONDS,
    max_clicks: int = ads.MAX_CLICKS,
    timeout: Seconds = orders.PAYMENT_TIMEOUT,
    delay: Seconds = SHORT_WAIT_SECONDS,
    cap_delay: Seconds = LONG_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Publish alerts for rapid login failures, blacklisted users and order timeouts as they occur.

    ``broker`` is ``kafka://host:port`` or a directory, and defaults to ``topics`` under ``output``.
    Messages have the format ``kind,seq,key,epoch_s,text`` and are keyed by user or order ID. Each
    is written to ``alerts`` before it is sent, so a message resent after a crash is identical.
    Returns the deduplicated contents of the topic.
    """
    quota = daily_quota(max_clicks)

    def process_login_batch(batch: MicroBatch) -> None:
        attempts_with_history = with_previous_failures(batch, ARRIVAL_ORDER, wait=None)
        consecutive_failures = logins.find_second_failures(
            attempts_with_history, ARRIVAL_ORDER, within
        )
        text = logins.CONSECUTIVE_MESSAGE.format(within=within)
        _append_alerts(batch, "login_fail", consecutive_failures, "user_id", text)

    def process_click_batch(batch: MicroBatch) -> None:
        over_cap = quota.numbered(batch).filter(col("number") > max_clicks)
        _append_alerts(
            batch,
            "ad_blacklist",
            over_cap,
            "user_id",
            ads.WARNING_TEMPLATE.format(max_clicks=max_clicks),
        )

    def process_order_batch(batch: MicroBatch) -> None:
        timed_out_orders = resolve_follow_ups(
            batch, orders.build_payment_follow_up(timeout)
        ).filter("NOT followed")
        _append_alerts(batch, "order_timeout", timed_out_orders, "order_id", "timeout")

    job = StreamingJob(
        spark, output, pace, within=within, max_clicks=max_clicks, timeout=timeout
    )
    attempts = logins.get_login_attempts(
        job.read(login_event, LOGIN_EVENT, ["user_id"], needs_seq=True)
    )
    clicks = drop_late_clicks(job, ad_click, cap_delay).drop(
        "province", "city", "newest_s"
    )
    create_and_pay_events = read_watermarked_events(job, order_event, delay)
    job.for_each_batch("login_fail", attempts, process_login_batch)
    job.for_each_batch(
        "ad_blacklist", quota.track(clicks), process_click_batch, "update"
    )
    job.for_each_batch(
        "order_timeout",
        buffer_until_watermark(create_and_pay_events),
        process_order_batch,
    )

    alert_types = "login_fail", "ad_blacklist", "order_timeout"
    alerts = reduce(
        DataFrame.union,
        [job.follow(f"alerts/{name}", MESSAGES_SCHEMA) for name in alert_types],
    )
    target_topic = topic_on(broker or f"{output}/topics", topic)
    job.publish(alerts, target_topic)
    job.run()
    return (
        target_topic.read(spark, identified=True)
        .selectExpr(
            "split_part(line, ',', 1) AS kind",
            "try_cast(split_part(line, ',', 2) AS BIGINT) AS seq",
            "split_part(line, ',', 3) AS message_key",
            "line AS value",
        )
        .distinct()
    )

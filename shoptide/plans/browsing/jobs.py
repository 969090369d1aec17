"""Jobs for sessionization, abandoned-cart alerts, item recommendations and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.times import Seconds
from shoptide.plans.browsing import analysis, profiles, recommend
from shoptide.plans.browsing.analysis import CART_TIMEOUT, SESSION_GAP
from shoptide.sinks.tables import overwrite_table
from shoptide.sources.feeds import AD_CLICK, LOGIN_EVENT, SUB_ORDER, USER_BEHAVIOR
from shoptide.sources.inputs import read_stored
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, SHORT_WAIT_SECONDS, Pace
from shoptide.streaming.stateful import buffer_until_watermark, resolve_follow_ups

SESSIONS_SCHEMA = (
    "user_id bigint, first_ts timestamp, last_ts timestamp,"
    " event_count bigint, pv bigint, buy_count bigint"
)
CART_ALERTS_SCHEMA = (
    "seq bigint, user_id bigint, item_id bigint, cart_ts timestamp, deadline timestamp"
)


def visitor_sessions(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    idle: Seconds = SESSION_GAP,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append each session to ``sessions`` once its user has been inactive for more than ``idle``."""
    job = StreamingJob(spark, output, pace, idle=idle)
    # Add one second because an event exactly at the end of the gap still extends the session.
    policy = AdmissionPolicy(delay + 1, size=idle, slide=1)
    events = analysis.select_session_events(
        job.read(user_behavior, USER_BEHAVIOR, ["user_id"], admission=policy)
    )
    job.append(
        "sessions", analysis.sessionize(job.watermarked(events, delay + 1), idle)
    )
    job.run()
    return job.table("sessions", SESSIONS_SCHEMA)


def abandoned_carts(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    timeout: Seconds = CART_TIMEOUT,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append a row to ``alerts`` for each cart item that is not purchased before its deadline."""

    def process_batch(batch: MicroBatch) -> None:
        resolved_carts = resolve_follow_ups(
            batch, analysis.purchase_after_cart(timeout)
        )
        batch.append(
            alerts=analysis.build_abandoned_cart_alerts(resolved_carts, timeout)
        )

    job = StreamingJob(spark, output, pace, timeout=timeout)
    required_columns = ["user_id", "item_id"]
    events = job.read(
        user_behavior,
        USER_BEHAVIOR,
        required_columns,
        AdmissionPolicy(delay),
        needs_seq=True,
    )
    cart_and_buy_events = job.watermarked(analysis.select_cart_events(events), delay)
    job.for_each_batch(
        "alerts", buffer_until_watermark(cart_and_buy_events), process_batch
    )
    job.run()
    return job.table("alerts", CART_ALERTS_SCHEMA)


def item_recommendations(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    cutoff: int,
    top: int = recommend.TOP_K,
    half_life: Seconds = recommend.HALF_LIFE,
) -> DataFrame:
    """Rebuild ``recommendations`` from the views before ``cutoff`` (Unix seconds)."""
    events = read_stored(spark, user_behavior, USER_BEHAVIOR).accepted
    recommendations = recommend.item_recommendations(
        events, cutoff=cutoff, top=top, half_life=half_life
    )
    return overwrite_table(recommendations, f"{output}/recommendations")


def shopper_profile(
    spark: SparkSession,
    user_behavior: str,
    ad_click: str,
    login_event: str,
    sub_order: str,
    output: str,
) -> DataFrame:
    """Rebuild ``profiles`` with one row per user summarizing browsing, clicks, logins and purchases."""
    inputs = user_behavior, ad_click, login_event, sub_order
    input_feeds = zip(
        inputs, (USER_BEHAVIOR, AD_CLICK, LOGIN_EVENT, SUB_ORDER), strict=True
    )
    tables = [read_stored(spark, source, feed).accepted for source, feed in input_feeds]
    return overwrite_table(profiles.shopper_profile(*tables), f"{output}/profiles")

"""Jobs that raise alerts on failed logins. Each job writes to the ``alerts`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shoptide.functions.times import Seconds, window_end
from shoptide.operators.bursts import detect_bursts
from shoptide.operators.ranking import top_k
from shoptide.operators.sequences import ARRIVAL_ORDER, EVENT_ORDER
from shoptide.plans.logins import analysis
from shoptide.plans.logins.analysis import (
    IP_WINDOW_SIZE,
    MIN_FAILS,
    MIN_USERS,
    WITHIN_SECONDS,
)
from shoptide.sinks.tables import overwrite_table
from shoptide.sources.feeds import LOGIN_EVENT
from shoptide.sources.inputs import read_stored
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, SHORT_WAIT_SECONDS, Pace
from shoptide.streaming.stateful import (
    PendingRows,
    buffer_until_watermark,
    aggregate_per_window,
)

PAIR_ALERTS_SCHEMA = (
    "user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp, msg string"
)
BURST_ALERTS_SCHEMA = f"{PAIR_ALERTS_SCHEMA}, fail_count bigint"
IP_ALERTS_SCHEMA = (
    "window_end timestamp, ip string, user_count bigint, fail_count bigint,"
    " first_fail_ts timestamp, last_fail_ts timestamp"
)


def _read_attempts(job: StreamingJob, login_event: str, delay: Seconds) -> DataFrame:
    events = job.read(
        login_event, LOGIN_EVENT, ["user_id"], AdmissionPolicy(delay), needs_seq=True
    )
    return job.watermarked(analysis.get_login_attempts(events), delay)


def with_previous_failures(
    batch: MicroBatch, order_by: Sequence[str], wait: Seconds | None
) -> DataFrame:
    """Return the batch's attempts plus each of its users' previous attempt, if that one failed.

    A failure stays in state until the user's next attempt, with a TTL of ``wait``. If ``wait`` is
    ``None``, it never expires.
    """
    pending_failures = PendingRows(
        batch, batch.rows.schema, batch.rows.select("user_id"), wait
    )
    latest_attempts = top_k(
        batch.rows, ["user_id"], [desc(name) for name in order_by], 1
    )
    pending_failures.put_back(latest_attempts.filter("failed"))
    return batch.rows.union(pending_failures.taken)


def login_fail_consecutive(
    spark: SparkSession,
    login_event: str,
    output: str,
    *,
    within: Seconds = WITHIN_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Alert when a user fails twice in a row in arrival order, less than ``within`` apart.

    Alerts are emitted immediately, without buffering, and no attempt is dropped as late.
    """

    def process_batch(batch: MicroBatch) -> None:
        attempts = with_previous_failures(batch, ARRIVAL_ORDER, wait=None)
        pairs = analysis.find_failure_pairs(attempts, ARRIVAL_ORDER, within)
        batch.append(
            alerts=analysis.build_pair_alerts(
                pairs, analysis.CONSECUTIVE_MESSAGE, within
            )
        )

    job = StreamingJob(spark, output, pace, within=within)
    events = job.read(login_event, LOGIN_EVENT, ["user_id"], needs_seq=True)
    job.for_each_batch("alerts", analysis.get_login_attempts(events), process_batch)
    job.run()
    return job.table("alerts", PAIR_ALERTS_SCHEMA)


def login_fail_pattern(
    spark: SparkSession,
    login_event: str,
    output: str,
    *,
    within: Seconds = WITHIN_SECONDS,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Alert when a user fails twice in a row in event-time order, regardless of arrival order."""

    def process_batch(batch: MicroBatch) -> None:
        attempts = with_previous_failures(batch, EVENT_ORDER, wait=within)
        pairs = analysis.find_failure_pairs(attempts, EVENT_ORDER, within)
        batch.append(
            alerts=analysis.build_pair_alerts(pairs, analysis.PATTERN_MESSAGE, within)
        )

    job = StreamingJob(spark, output, pace, within=within)
    job.for_each_batch(
        "alerts",
        buffer_until_watermark(_read_attempts(job, login_event, delay)),
        process_batch,
    )
    job.run()
    return job.table("alerts", PAIR_ALERTS_SCHEMA)


def login_fail_burst(
    spark: SparkSession,
    login_event: str,
    output: str,
    *,
    within: Seconds = WITHIN_SECONDS,
    min_fails: int = MIN_FAILS,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Alert once per burst of consecutive failures, after the watermark passes its window end."""

    def process_batch(batch: MicroBatch) -> None:
        attempt_counts = batch.with_carried(
            analysis.aggregate_attempts_per_second(batch.rows)
        )
        bursts = batch.hold_to_split(detect_bursts(attempt_counts, ["user_id"], within))
        is_closed = col("epoch_s") + within < batch.watermark
        batch.append(
            alerts=analysis.build_burst_alerts(
                bursts.filter(is_closed), within, min_fails
            )
        )
        batch.carry(bursts.filter(~is_closed))

    job = StreamingJob(spark, output, pace, within=within)
    job.for_each_batch(
        "alerts",
        buffer_until_watermark(_read_attempts(job, login_event, delay)),
        process_batch,
    )
    job.run()
    return job.table("alerts", BURST_ALERTS_SCHEMA)


def login_fail_by_ip(
    spark: SparkSession,
    login_event: str,
    output: str,
    *,
    size: Seconds = IP_WINDOW_SIZE,
    min_users: int = MIN_USERS,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Alert on each IP with failed logins on at least ``min_users`` accounts in a window."""
    job = StreamingJob(spark, output, pace, size=size)
    events = job.read(
        login_event, LOGIN_EVENT, ["user_id"], admission=AdmissionPolicy(delay, size)
    )
    failures = analysis.filter_failures_with_ip(events)
    account_stats = aggregate_per_window(
        job.watermarked(failures, delay),
        size,
        ["ip", "user_id"],
        *analysis.failure_aggregates(),
    )
    alerts = analysis.build_ip_alerts(account_stats, ["window", "epoch_s"], min_users)
    job.append("alerts", alerts.select(window_end(size), "*").drop("window", "epoch_s"))
    job.run()
    return job.table("alerts", IP_ALERTS_SCHEMA)


def login_alerts_backfill(
    spark: SparkSession,
    login_event: str,
    output: str,
    *,
    within: Seconds = WITHIN_SECONDS,
    min_fails: int = MIN_FAILS,
) -> DataFrame:
    """Rebuild ``alerts`` from stored logins with all three failure rules, partitioned by rule."""
    events = read_stored(spark, login_event, LOGIN_EVENT).accepted
    alerts = analysis.login_alerts(events, within=within, min_fails=min_fails)
    return overwrite_table(alerts, f"{output}/alerts", partition_by=["rule"])

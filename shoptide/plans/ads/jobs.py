"""Jobs that cap ad clicks, blacklist users who exceed the cap and count the remaining clicks.

The streaming jobs apply the cap in arrival order, so they never need to buffer clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from shoptide.functions.times import DAY, Seconds
from shoptide.operators.windows import SlidingWindows
from shoptide.plans.ads import analysis, anomalies
from shoptide.plans.ads.analysis import MAX_CLICKS, WINDOW_SIZE, WINDOW_SLIDE
from shoptide.sinks.tables import materialize, overwrite_table
from shoptide.sources.feeds import AD_CLICK
from shoptide.sources.inputs import read_stored
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import (
    UNTIL_CAUGHT_UP,
    LONG_WAIT_SECONDS,
    SHORT_WAIT_SECONDS,
    Pace,
)
from shoptide.streaming.stateful import QuotaCounter, count_sliding_windows

WARNINGS_SCHEMA = "user_id bigint, ad_id bigint, ts timestamp, msg string"
PROVINCE_COUNTS_SCHEMA = "window_end timestamp, province string, cnt bigint"


def daily_quota(max_clicks: int) -> QuotaCounter:
    """Return a counter that numbers clicks per user, ad and UTC day, up to ``max_clicks + 1``."""
    return QuotaCounter(["user_id", "ad_id"], DAY, max_clicks + 1)


def drop_late_clicks(job: StreamingJob, ad_click: str, delay: Seconds) -> DataFrame:
    """Read the click stream, dropping clicks that arrive more than ``delay`` after their day ends."""
    admission_policy = AdmissionPolicy(delay, DAY, stamped=True)
    clicks = job.read(
        ad_click, AD_CLICK, ["user_id", "ad_id"], admission_policy, needs_seq=True
    )
    return job.watermarked(clicks, delay)


def _apply_click_cap(
    job: StreamingJob, ad_click: str, max_clicks: int, delay: Seconds, keep_clicks: bool
) -> None:
    """Apply the daily cap, writing ``warnings`` and, if ``keep_clicks`` is set, ``kept_clicks``."""
    quota = daily_quota(max_clicks)

    def process_batch(batch: MicroBatch) -> None:
        numbered_clicks = quota.numbered(batch)
        tables = {}
        if keep_clicks:
            capped_clicks = batch.hold(numbered_clicks).filter(
                col("number") <= max_clicks
            )
            tables["kept_clicks"] = capped_clicks.select(*AD_CLICK.columns, "newest_s")
        first_excess_clicks = numbered_clicks.filter(col("number") > max_clicks)
        batch.append(
            warnings=analysis.build_blacklist_warnings(first_excess_clicks, max_clicks),
            **tables,
        )

    events = drop_late_clicks(job, ad_click, delay)
    if not keep_clicks:
        events = events.drop("province", "city", "newest_s")
    job.for_each_batch("cap", quota.track(events), process_batch, "update")


def ad_blacklist(
    spark: SparkSession,
    ad_click: str,
    output: str,
    *,
    max_clicks: int = MAX_CLICKS,
    delay: Seconds = LONG_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append one row to ``warnings`` when a user exceeds ``max_clicks`` on an ad in a UTC day.

    Each day's counts are retained until ``delay`` after the day ends.
    """
    job = StreamingJob(spark, output, pace, max_clicks=max_clicks)
    _apply_click_cap(job, ad_click, max_clicks, delay, keep_clicks=False)
    job.run()
    return job.table("warnings", WARNINGS_SCHEMA)


def ad_clicks_by_province(
    spark: SparkSession,
    ad_click: str,
    output: str,
    *,
    max_clicks: int = MAX_CLICKS,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    delay: Seconds = SHORT_WAIT_SECONDS,
    cap_delay: Seconds = LONG_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append each closed window's clicks per province to ``counts``, after applying the daily cap.

    Clicks within the cap are written to ``kept_clicks``, and blacklisted users to ``warnings``. As
    in ``ad_blacklist``, each day's counts are retained until ``cap_delay`` after the day ends.
    """
    job = StreamingJob(
        spark, output, pace, max_clicks=max_clicks, size=size, slide=slide
    )
    _apply_click_cap(
        job, ad_click, max_clicks, max(cap_delay, size + delay), keep_clicks=True
    )
    capped_clicks = job.follow("kept_clicks", f"{AD_CLICK.schema}, newest_s bigint")
    windows = SlidingWindows(size, slide)
    count_sliding_windows(
        job, "counts", capped_clicks, ["province"], windows, delay, windows.expand
    )
    job.run()
    return job.table("counts", PROVINCE_COUNTS_SCHEMA)


def ad_click_cap(
    spark: SparkSession, ad_click: str, output: str, *, max_clicks: int = MAX_CLICKS
) -> DataFrame:
    """Rebuild ``kept_clicks`` with the first ``max_clicks`` stored clicks per user, ad and UTC day."""
    events = read_stored(spark, ad_click, AD_CLICK).accepted
    capped_clicks = analysis.ad_click_cap(events, max_clicks=max_clicks)
    # Add the feed's event-time column so the table can be used as input to any ad job.
    clicks_with_epoch = capped_clicks.withColumn("epoch_s", unix_seconds("ts"))
    return overwrite_table(clicks_with_epoch, f"{output}/kept_clicks").drop("epoch_s")


def ad_click_anomaly_scores(
    spark: SparkSession, ad_click: str, output: str
) -> DataFrame:
    """Train a click anomaly model, save it to ``model`` and write user-day scores to ``scores``."""
    user_days = anomalies.user_days(read_stored(spark, ad_click, AD_CLICK).accepted)
    user_days = materialize(user_days, "user_days")
    model = overwrite_table(anomalies.train_anomaly_model(user_days), f"{output}/model")
    return overwrite_table(
        anomalies.score_user_days(user_days, model), f"{output}/scores"
    )

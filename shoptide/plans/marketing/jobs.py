"""Streaming jobs that count app promotion events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.times import Seconds
from shoptide.operators.windows import SlidingWindows
from shoptide.plans.marketing import analysis
from shoptide.plans.marketing.analysis import GROUP_KEYS, WINDOW_SIZE, WINDOW_SLIDE
from shoptide.sources.feeds import MARKETING_EVENT
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, SHORT_WAIT_SECONDS, Pace
from shoptide.streaming.stateful import count_sliding_windows

COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, channel string, behavior string, cnt bigint"


def _count_events(
    job: StreamingJob,
    marketing_event: str,
    windows: SlidingWindows,
    delay: Seconds,
    as_total: bool,
) -> DataFrame:
    policy = AdmissionPolicy(delay, windows.size, windows.slide, stamped=True)
    events = analysis.filter_promotion_events(
        job.read(marketing_event, MARKETING_EVENT, admission=policy)
    )
    labelled_events = analysis.with_total_labels(events) if as_total else events
    expand_counts = partial(analysis.window_counts, windows=windows)
    count_sliding_windows(
        job, "counts", labelled_events, GROUP_KEYS, windows, delay, expand_counts
    )
    job.run()
    return job.table("counts", COUNTS_SCHEMA)


def marketing_by_channel(
    spark: SparkSession,
    marketing_event: str,
    output: str,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append each closed window's promotion event counts per channel and behavior to ``counts``."""
    job = StreamingJob(spark, output, pace, size=size, slide=slide)
    return _count_events(
        job, marketing_event, SlidingWindows(size, slide), delay, as_total=False
    )


def marketing_total(
    spark: SparkSession,
    marketing_event: str,
    output: str,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append each closed window's total promotion event count to ``counts``."""
    job = StreamingJob(spark, output, pace, size=size, slide=slide)
    return _count_events(
        job, marketing_event, SlidingWindows(size, slide), delay, as_total=True
    )

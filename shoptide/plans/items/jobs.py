"""Streaming and batch jobs that maintain and backfill the item leaderboard."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, unix_seconds, when

from shoptide.functions.times import DAY, Seconds, epoch_to_date, floor_div
from shoptide.operators.windows import SlidingWindows
from shoptide.plans.items import analysis
from shoptide.plans.items.analysis import WINDOW_SIZE, WINDOW_SLIDE, TOP_N
from shoptide.plans.traffic.analysis import IS_VIEW, views
from shoptide.session import use_default_settings
from shoptide.sinks.days import DayRange, overwrite_day_partitions
from shoptide.sinks.reports import overwrite_reports
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.inputs import read_stored
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, SHORT_WAIT_SECONDS, Pace
from shoptide.streaming.stateful import count_sliding_windows

RANKINGS_SCHEMA = "window_end timestamp, rank int, item_id bigint, cnt bigint"
LEDGER_SCHEMA = "seq bigint, outcome string, windows_counted int"

# RocksDB preallocates disk for each open state store, and stores stay open for a while after a run.
_NO_PREALLOCATION_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
}


def _rank_items(
    job: StreamingJob, user_behavior: str, top: int, policy: AdmissionPolicy
) -> None:
    needs_seq = policy.audit is not None
    events = views(
        job.read(user_behavior, USER_BEHAVIOR, ["item_id"], policy, needs_seq)
    )
    windows = SlidingWindows(policy.size, policy.slide)
    select_top_items = partial(windows.leaders, key="item_id", top=top)
    count_sliding_windows(
        job, "rankings", events, ["item_id"], windows, policy.delay, select_top_items
    )
    job.run()


def hot_items(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
    delay: Seconds = SHORT_WAIT_SECONDS,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Stream the leaderboard, appending each closed window's most viewed items to ``rankings``."""
    job = StreamingJob(spark, output, pace, size=size, slide=slide)
    policy = AdmissionPolicy(delay, size, slide, wanted=IS_VIEW, stamped=True)
    _rank_items(job, user_behavior, top, policy)
    return job.table("rankings", RANKINGS_SCHEMA)


def _build_audit_tables(
    rows: DataFrame, windows: SlidingWindows, delay: Seconds
) -> dict[str, DataFrame]:
    event_time = col("epoch_s")
    is_view = col("outcome").isin("accepted", "late")
    last_closed_window = windows.last_ended(
        greatest(event_time, col("newest_s") - delay)
    )
    open_window_count = greatest(
        floor_div(event_time, windows.slide) - last_closed_window, lit(0)
    )
    outcome = (
        when(~expr(IS_VIEW).eqNullSafe(True), "filtered")
        .when(col("outcome") != "accepted", col("outcome"))
        .when(last_closed_window > windows.last_ended(event_time), "partly_late")
        .otherwise("counted")
    )
    windows_counted = when(is_view, open_window_count).otherwise(0).cast("int")
    classified = rows.withColumns(
        {"outcome": outcome, "windows_counted": windows_counted}
    )
    classified = classified.drop("time_s", "heartbeat_s")
    return {
        "ledger": classified.select("seq", "outcome", "windows_counted"),
        f"late/{USER_BEHAVIOR.name}": classified.filter(
            "outcome IN ('late', 'partly_late')"
        ),
        f"quarantine/{USER_BEHAVIOR.name}": classified.filter(
            "outcome IN ('invalid', 'future')"
        ),
    }


def late_view_ledger(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
    delay: Seconds = 0,
    beyond_median: Seconds = 7 * DAY,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Stream the item leaderboard and record the outcome of every input row in ``ledger``.

    A view is ``counted`` if all its windows were open, ``partly_late`` if some were, and ``late``
    if none were. Other rows are ``filtered``, ``invalid``, or ``future`` (event time more than
    ``beyond_median`` after the median view time of their batch).
    """
    audit = partial(
        _build_audit_tables, windows=SlidingWindows(size, slide), delay=delay
    )
    policy = AdmissionPolicy(
        delay,
        size,
        slide,
        wanted=IS_VIEW,
        stamped=True,
        beyond_median=beyond_median,
        audit=audit,
    )
    job = StreamingJob(spark, output, pace, size=size, slide=slide, delay=delay)
    with use_default_settings(spark, _NO_PREALLOCATION_SETTINGS):
        _rank_items(job, user_behavior, top, policy)
    return job.table("ledger", LEDGER_SCHEMA)


def hot_items_backfill(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Backfill ``rankings_by_day`` for a date range, or for all dates by default.

    Windows are partitioned by their UTC end date. Partitions outside the range are unchanged.
    """
    day_range = DayRange(first_day, last_day)
    events = read_stored(spark, user_behavior, USER_BEHAVIOR).accepted
    events_in_range = events.filter(day_range.holds("epoch_s", lead_in=size))
    ranking = analysis.hot_items(events_in_range, size=size, slide=slide, top=top)
    ranking_with_date = ranking.select(epoch_to_date(unix_seconds("window_end")), "*")
    return overwrite_day_partitions(
        ranking_with_date, f"{output}/rankings_by_day", day_range
    )


def hot_items_report(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Write each window's most viewed items as a text block to ``reports`` and ``text``."""
    events = read_stored(spark, user_behavior, USER_BEHAVIOR).accepted
    ranking = analysis.hot_items(events, size=size, slide=slide, top=top)
    return overwrite_reports(analysis.format_item_report(ranking), output)

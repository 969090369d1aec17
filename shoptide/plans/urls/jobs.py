"""URL ranking jobs. An input path without a source prefix is read as a table of raw log lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shoptide.functions.times import Seconds
from shoptide.operators.windows import SlidingWindows
from shoptide.plans.urls import analysis
from shoptide.plans.urls.analysis import (
    MAX_OUT_OF_ORDERNESS,
    ALLOWED_LATENESS,
    WINDOW_SIZE,
    WINDOW_SLIDE,
    TOP_N,
)
from shoptide.sinks.reports import overwrite_reports
from shoptide.sources.feeds import build_request_feed
from shoptide.sources.inputs import default_to_raw_source, read_stored
from shoptide.streaming.intake import AdmissionPolicy
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, Pace
from shoptide.streaming.stateful import (
    count_sliding_windows,
    aggregate_per_window,
    upsert_windows,
)

RANKINGS_SCHEMA = "window_end timestamp, rank int, url string, cnt bigint"


def _read_requests(
    job: StreamingJob,
    access_log: str,
    time_zone: str,
    windows: SlidingWindows,
    delay: Seconds,
) -> DataFrame:
    feed = build_request_feed(time_zone)
    admission = AdmissionPolicy(delay, windows.size, windows.slide, stamped=True)
    return job.read(
        default_to_raw_source(access_log), feed, ["url"], admission=admission
    )


def hot_urls(
    spark: SparkSession,
    access_log: str,
    output: str,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
    delay: Seconds = MAX_OUT_OF_ORDERNESS + ALLOWED_LATENESS,
    time_zone: str = "UTC",
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Stream requests and append the top URLs of each closed window to ``rankings``."""
    job = StreamingJob(spark, output, pace, size=size, slide=slide)
    windows = SlidingWindows(size, slide)
    requests = _read_requests(job, access_log, time_zone, windows, delay)
    rank_urls = partial(windows.leaders, key="url", top=top)
    count_sliding_windows(job, "rankings", requests, ["url"], windows, delay, rank_urls)
    job.run()
    return job.table("rankings", RANKINGS_SCHEMA)


def url_ranking_full(
    spark: SparkSession,
    access_log: str,
    output: str,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    delay: Seconds = MAX_OUT_OF_ORDERNESS + ALLOWED_LATENESS,
    time_zone: str = "UTC",
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append each closed window's ranking of all requested URLs to ``rankings``."""
    job = StreamingJob(spark, output, pace, size=size, slide=slide)
    windows = SlidingWindows(size, slide)
    requests = _read_requests(job, access_log, time_zone, windows, delay)
    rank_urls = partial(analysis.rank_all, windows=windows)
    count_sliding_windows(job, "rankings", requests, ["url"], windows, delay, rank_urls)
    job.run()
    return job.table("rankings", RANKINGS_SCHEMA)


def hot_urls_revised(
    spark: SparkSession,
    access_log: str,
    output: str,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
    delay: Seconds = MAX_OUT_OF_ORDERNESS + ALLOWED_LATENESS,
    time_zone: str = "UTC",
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Upsert the top URLs into ``rankings`` as requests arrive, before their windows close.

    A window is ranked as soon as it has a request and finalized ``delay`` after its end. A request
    that is too late for some of its windows still counts in the others.
    """
    windows = SlidingWindows(size, slide)

    def upsert_rankings(batch: MicroBatch) -> None:
        def compact_panes(panes: DataFrame) -> DataFrame:
            active_panes = panes.filter(col("epoch_s") > batch.watermark)
            return active_panes.groupBy("epoch_s", "url").agg(F.max("cnt").alias("cnt"))

        panes = compact_panes(
            batch.rows.union(batch.logged(batch.rows.schema, compact_panes))
        )
        last_finalized = windows.last_ended(lit(batch.watermark + size).cast("bigint"))
        open_ranges = windows.stretches(
            windows.after(windows.spans(panes), last_finalized), ["url"]
        )
        rankings = batch.hold(windows.leaders(open_ranges, "url", top))
        upsert_windows(batch, "rankings", rankings, period=size)
        batch.log(batch.rows)

    job = StreamingJob(spark, output, pace, size=size, slide=slide)
    # Keep each pane open until the last window that contains it is finalized.
    requests = job.watermarked(
        _read_requests(job, access_log, time_zone, windows, delay), delay + size
    )
    counts = aggregate_per_window(
        requests, windows.pane, ["url"], count("*").alias("cnt")
    )
    job.for_each_batch("rankings", counts.drop("window"), upsert_rankings, "update")
    job.run()
    return job.table("rankings", RANKINGS_SCHEMA)


def hot_urls_report(
    spark: SparkSession,
    access_log: str,
    output: str,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
    time_zone: str = "UTC",
) -> DataFrame:
    """Write a text report of each window's top URLs to ``reports`` and ``text``."""
    requests = read_stored(
        spark, default_to_raw_source(access_log), build_request_feed(time_zone)
    )
    ranking = analysis.hot_urls(requests.accepted, size=size, slide=slide, top=top)
    return overwrite_reports(analysis.format_url_report(ranking), output)

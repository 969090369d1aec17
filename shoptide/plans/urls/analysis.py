"""Leaderboards over parsed requests. URLs are matched exactly, and ties are broken by ascending URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    format_string,
    greatest,
    substring_index,
)

from shoptide.functions.times import HOUR, MINUTE, Seconds, window_end
from shoptide.operators.filters import filter_not_null
from shoptide.operators.ordered import OrderedWindow
from shoptide.operators.ranking import format_leaderboard_report, top_k
from shoptide.operators.windows import SlidingWindows
from shoptide.sinks.tables import materialize

WINDOW_SIZE = 10 * MINUTE
WINDOW_SLIDE = 5
TOP_N = 5
# A window waits one second for out-of-order requests, then accepts late ones for another minute.
MAX_OUT_OF_ORDERNESS = 1
ALLOWED_LATENESS = 60

# Operations report format: one line per rank, and a separator at the end of each block.
_REPORT_ENTRY_FORMAT = "NO%d: URL=%s 访问量=%d"
_REPORT_SEPARATOR = "=" * 31

# File extensions of static assets: scripts, stylesheets, images and fonts.
_ASSET_EXTENSIONS = ("js", "css", "ico", "png", "jpg", "gif", "svg", "woff2")


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    return filter_not_null(requests, "url", "epoch_s")


def hot_urls(
    requests: DataFrame,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Return the most requested URLs per sliding window, including assets and all HTTP methods."""
    windows = SlidingWindows(size, slide)
    return windows.leaders(
        windows.counts(_filter_valid_requests(requests), ["url"]), "url", top
    )


def rank_all(
    counts: DataFrame, windows: SlidingWindows, largest_share: float = 1
) -> DataFrame:
    """Expand URL counts from window ranges to individual windows and rank every URL in each.

    ``largest_share`` is an upper bound on the fraction of result rows in any one window, if known.
    """
    by_count = OrderedWindow.by(
        windows.expand(counts).withColumn("minus_cnt", -col("cnt")).drop("cnt"),
        keys=["window_end"],
        order=["minus_cnt", "url"],
        largest_share=largest_share,
    )
    return by_count.with_number("rank").rows.selectExpr(
        "window_end", "CAST(rank AS INT) AS rank", "url", "-minus_cnt AS cnt"
    )


def url_ranking_full(
    requests: DataFrame, *, size: Seconds = WINDOW_SIZE, slide: Seconds = WINDOW_SLIDE
) -> DataFrame:
    """Rank every requested URL in each sliding window, with no top-N limit."""
    windows = SlidingWindows(size, slide)
    # Each request falls in size / slide windows, which bounds any one window's share of the rows.
    return rank_all(
        windows.counts(_filter_valid_requests(requests), ["url"]),
        windows,
        1 / max(size // slide, 1),
    )


def hot_urls_allowed_lateness(
    requests: DataFrame,
    *,
    size: Seconds = WINDOW_SIZE,
    slide: Seconds = WINDOW_SLIDE,
    top: int = TOP_N,
    delay: Seconds = MAX_OUT_OF_ORDERNESS + ALLOWED_LATENESS,
) -> DataFrame:
    """Reproduce the streaming URL leaderboard, where windows accept late requests for ``delay``.

    A request is dropped from windows that ended at or before the watermark: the maximum event time
    of earlier arrivals minus ``delay``. It still counts in its later windows.
    """
    windows = SlidingWindows(size, slide)
    # Materialize first: an ordered scan reads its input several times, which could re-parse the log.
    parsed = materialize(
        _filter_valid_requests(requests).select("seq", "epoch_s", "url"), "hits"
    )
    by_arrival = OrderedWindow.by(parsed, keys=[], order=["seq"])
    hits = by_arrival.with_earlier_max("newest_s", "epoch_s").rows
    window_cutoff = greatest(col("newest_s") - delay, col("epoch_s"))
    panes = windows.pane_counts(
        hits, ["url", windows.last_ended(window_cutoff).alias("frozen")]
    )
    on_time_spans = windows.after(windows.spans(panes), col("frozen")).drop("frozen")
    return windows.leaders(windows.stretches(on_time_spans, ["url"]), "url", top)


def hot_pages(
    requests: DataFrame, *, size: Seconds = HOUR, top: int = TOP_N
) -> DataFrame:
    """Return the most requested pages per window, with their distinct client IP counts.

    A page is a URL without its query string. Scripts, stylesheets, images and fonts are excluded.
    """
    is_asset = col("page").rlike(rf"(?i)\.({'|'.join(_ASSET_EXTENSIONS)})\z")
    counts = (
        _filter_valid_requests(requests)
        .withColumn("page", substring_index("url", "?", 1))
        .filter(~is_asset)
        .groupBy(window_end(size), "page")
        .agg(count("*").alias("cnt"), count_distinct("ip").alias("ip_count"))
    )
    ranked = top_k(counts, ["window_end"], [desc("cnt"), "page"], top)
    return ranked.select("window_end", "rank", "page", "cnt", "ip_count")


def format_url_report(ranking: DataFrame) -> DataFrame:
    """Format each window of a URL leaderboard as a text block for the operations report."""
    entry = format_string(_REPORT_ENTRY_FORMAT, "rank", "url", "cnt")
    return format_leaderboard_report(ranking, entry, _REPORT_SEPARATOR)

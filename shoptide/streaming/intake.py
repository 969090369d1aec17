"""The ingestion stage of a streaming job, which decodes each row once and classifies it.

A row is *quarantined* if it is invalid or future-dated, *filtered* if the job does not use its event
type, *late* if all of its windows have closed, and otherwise *accepted*. Only accepted rows go
downstream, so none are dropped silently and bad timestamps cannot advance the job's watermark.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from shoptide import files
from shoptide.functions.times import CLOCK_RANGE, TICKS_PER_SECOND, Seconds, floor_div
from shoptide.sources.feeds import Feed
from shoptide.streaming.micro_batch import MicroBatch

# Minimum number of events in a batch to trust a forward jump in its median event time.
_QUORUM = 10


@dataclass(frozen=True)
class AdmissionPolicy:
    """Filtering and lateness rules for a feed's events.

    delay, size, slide, utc_offset
        An event is late once an earlier batch has reached ``delay`` past the end of the event's last
        window. Without a ``delay``, no event is late. Windows are tumbling unless ``slide`` is set.
    wanted
        SQL predicate selecting the events the job uses. Other events do not advance event time.
    stamped
        Whether to add ``newest_s``, the feed's maximum event time before the current batch.
    beyond_median
        If set, events more than this many seconds after the batch median are future-dated. This
        replaces gap-based detection.
    audit
        Builds additional tables from all rows of a batch, with their ``outcome`` and ``reason``.
    """

    delay: Seconds | None = None
    size: Seconds = 1
    slide: Seconds | None = None
    utc_offset: Seconds = 0
    wanted: str = "true"
    stamped: bool = False
    beyond_median: Seconds | None = None
    audit: Callable[[DataFrame], Mapping[str, DataFrame]] | None = None

    def earliest_in_time(self, max_event_time: int | None) -> int:
        """Return the earliest Unix second that is not late, given the feed's ``max_event_time``."""
        if max_event_time is None or self.delay is None:
            return -CLOCK_RANGE
        start_cutoff = max_event_time - self.delay - self.size
        slide = self.slide or self.size
        return start_cutoff - (start_cutoff + self.utc_offset) % slide + slide


class _EventTimeProgress(NamedTuple):
    """A feed's maximum trusted event time and the approximate median of its latest batch."""

    newest: int | None = None
    middle: int | None = None


def _max_time(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)


def _filter_accepted_spans(spans: Sequence[Row]) -> list[Row]:
    return [span for span in spans if span.outcome == "accepted"]


def _median_span_start(spans: Sequence[Row]) -> int:
    """Return the start time of the span containing the median event."""
    running_totals = list(accumulate(span.events for span in spans))
    return spans[sum(2 * total < running_totals[-1] for total in running_totals)].first


def _advance_progress(
    previous: _EventTimeProgress, spans: Sequence[Row], max_gap: Seconds
) -> _EventTimeProgress:
    """Advance event time from the batch median through ``spans`` until a gap exceeds ``max_gap``.

    A jump after a long idle period is trusted if the batch has at least ``_QUORUM`` events, or once
    a second batch confirms it.
    """
    if not spans:
        return previous
    median_start = _median_span_start(spans)
    is_trusted = (
        previous.middle is None or sum(span.events for span in spans) >= _QUORUM
    )
    max_event_time = _max_time(
        previous.newest,
        median_start if is_trusted else min(median_start, previous.middle),
    )
    for span in spans:
        if span.first - max_event_time <= max_gap:
            max_event_time = max(max_event_time, span.last)
    return _EventTimeProgress(max_event_time, median_start)


class IntakeRouter:
    """Routes one feed's rows to the ``events``, ``late`` and ``quarantine`` tables.

    Each batch holds feed rows with their ``reason``, and heartbeat rows with only ``heartbeat_s``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        feed: Feed,
        policy: AdmissionPolicy,
        max_gap: Seconds,
    ):
        self._spark = spark
        self._folder = f"{state_dir}/progress"
        self._feed = feed
        self._rule = policy
        self._longest_gap = max_gap
        self._notes: list[files.StagingPath] = []

    def take(self, batch: MicroBatch) -> None:
        """Classify a batch's rows, write them to their output tables and save the progress."""
        policy = self._rule
        feed_name = self._feed.name
        previous = self._progress_before(batch.number)
        spans = self._spans(self._classified(batch.rows))
        future_cutoff = self._median_limit(batch.rows, _filter_accepted_spans(spans))
        if any(
            span.first <= future_cutoff < span.last
            for span in _filter_accepted_spans(spans)
        ):
            spans = self._spans(self._classified(batch.rows, latest=future_cutoff))
        candidate_spans = [
            span for span in _filter_accepted_spans(spans) if span.last <= future_cutoff
        ]
        max_gap = self._longest_gap if policy.beyond_median is None else 2 * CLOCK_RANGE
        progress = _advance_progress(previous, candidate_spans, max_gap)
        earliest = policy.earliest_in_time(previous.newest)
        latest = (
            future_cutoff
            if progress.newest is None
            else min(future_cutoff, progress.newest)
        )

        classified_df = self._classified(batch.rows, earliest, latest)
        classified_df = classified_df.withColumn(
            "newest_s", lit(previous.newest).cast("bigint")
        )
        columns = [*self._feed.columns, "newest_s"]
        tables = {}
        if candidate_spans:
            tables[f"events/{feed_name}"] = classified_df.filter(
                "outcome = 'accepted'"
            ).select(*columns)
        if candidate_spans and candidate_spans[0].first < earliest:
            tables[f"late/{feed_name}"] = classified_df.filter(
                "outcome = 'late'"
            ).select(*columns)
        has_rejects = any(span.outcome in ("invalid", "future") for span in spans)
        if (
            has_rejects
            or batch.number == 0
            or any(span.last > latest for span in _filter_accepted_spans(spans))
        ):
            quarantine_columns = (
                ["seq", "line"]
                if "line" in classified_df.columns
                else self._feed.columns
            )
            rejected_df = classified_df.filter("reason IS NOT NULL")
            tables[f"quarantine/{feed_name}"] = rejected_df.select(
                *quarantine_columns, "reason"
            )
        if policy.audit:
            tables |= policy.audit(classified_df.filter("outcome != 'heartbeat'"))
        batch.append(**tables)

        heartbeat_times = [span.last for span in spans if span.outcome == "heartbeat"]
        self._note(
            batch.number,
            progress._replace(newest=_max_time(progress.newest, *heartbeat_times)),
        )

    def _classified(
        self, df: DataFrame, earliest: int | None = None, latest: int | None = None
    ) -> DataFrame:
        """Add ``time_s`` and ``outcome``, accepting events from ``earliest`` to ``latest``."""
        time_column = self._feed.time_column
        seconds = coalesce(
            "heartbeat_s", floor_div(time_column, TICKS_PER_SECOND[time_column])
        )
        event_time = least(greatest(seconds, lit(-CLOCK_RANGE)), lit(CLOCK_RANGE))
        # Keep this a single expression: Spark inlines it into every filter on the column, and each
        # step that redefined the column would double the inlined expression.
        outcome = (
            when(col("heartbeat_s").isNotNull(), "heartbeat")
            .when(col("reason").isNotNull(), "invalid")
            .when(~expr(self._rule.wanted).eqNullSafe(True), "filtered")
            .when(event_time > lit(latest), "future")
            .when(event_time < lit(earliest), "late")
            .otherwise("accepted")
        )
        reason = expr("IF(outcome = 'future', 'future_time', reason)")
        return df.withColumns({"time_s": event_time, "outcome": outcome}).withColumn(
            "reason", reason
        )

    def _median_limit(self, df: DataFrame, accepted_spans: Sequence[Row]) -> int:
        """Return the median event time plus ``beyond_median``, or ``CLOCK_RANGE`` if not needed.

        The exact median requires an extra scan, which is skipped in the common case where
        ``accepted_spans`` show that no event can exceed the cutoff.
        """
        tolerance = self._rule.beyond_median
        if (
            tolerance is None
            or not accepted_spans
            or accepted_spans[-1].last <= _median_span_start(accepted_spans) + tolerance
        ):
            return CLOCK_RANGE
        median = expr(
            "CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY time_s) AS BIGINT)"
        )
        return (
            self._classified(df).filter("outcome = 'accepted'").agg(median).first()[0]
            + tolerance
        )

    def _spans(self, df: DataFrame) -> list[Row]:
        """Collect the time range and row count for each outcome, sorted by start time.

        Accepted rows are further grouped into time buckets as wide as the maximum gap.
        """
        time_bucket = when(
            col("outcome") == "accepted", floor_div("time_s", self._longest_gap)
        )
        agg_exprs = "min(time_s) AS first", "max(time_s) AS last", "count(*) AS events"
        spans_df = df.groupBy("outcome", time_bucket).agg(*map(expr, agg_exprs))
        return sorted(spans_df.collect(), key=lambda span: span.first)

    def _progress_before(self, batch_id: int) -> _EventTimeProgress:
        earlier_ids = [
            saved_id
            for saved_id in files.list_numeric_suffixes(self._spark, self._folder)
            if saved_id < batch_id
        ]
        if not earlier_ids:
            return _EventTimeProgress()
        progress_json = files.read_text(
            self._spark, f"{self._folder}/{max(earlier_ids)}"
        )
        return _EventTimeProgress(*json.loads(progress_json))

    def _note(self, batch_id: int, progress: _EventTimeProgress) -> None:
        """Save a batch's progress, retaining the previous batch's in case of a retry."""
        path = f"{self._folder}/{batch_id}"
        if progress_file := files.write_text_if_absent(
            self._spark, path, json.dumps(progress)
        ):
            self._notes.append(progress_file)
        if len(self._notes) > 2:
            self._notes.pop(0).discard()

"""Stateful operators for streams from :meth:`StreamingJob.watermarked`.

Each is a watermarked streaming aggregation, so Spark manages and evicts its state. Unlike
``dropDuplicates`` or a per-key state function, an aggregation pre-aggregates rows before the
shuffle, so a hot key never overloads a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    greatest,
    lit,
    unix_seconds,
)
from pyspark.sql.types import StructType

from shoptide.functions.times import CLOCK_SHIFT, DAY, Seconds, floor_div, floor_to
from shoptide.operators.joins import lookup_join
from shoptide.operators.ranking import top_k
from shoptide.operators.sequences import FollowUpPattern
from shoptide.operators.windows import SlidingWindows
from shoptide.sinks.merged import MergeFn, upsert_by
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch


def aggregate_per_window(
    events: DataFrame,
    window_size: Seconds,
    keys: Sequence[Column | str],
    *agg_exprs: Column,
    utc_offset: Seconds = 0,
) -> DataFrame:
    """Aggregate by key and tumbling ``window``, setting ``epoch_s`` to the window start.

    In append mode, all rows of a window are emitted in the batch where the watermark passes the
    window end. In update mode, a row is emitted whenever it changes.
    """
    duration = f"{window_size} seconds"
    window = F.window(
        "clock",
        duration,
        duration,
        f"{(CLOCK_SHIFT - utc_offset) % window_size} seconds",
    )
    window_start = floor_to("epoch_s", window_size, utc_offset).alias("epoch_s")
    return events.groupBy(window, window_start, *keys).agg(*agg_exprs)


def buffer_until_watermark(events: DataFrame) -> DataFrame:
    """Buffer each event until the watermark passes its event-time second. Use append mode.

    Every event in a batch is then later than all events in previous batches, regardless of
    arrival order. Events must have a ``seq``, which also distributes a hot key's state evenly.
    """
    columns = [name for name in events.columns if name not in ("clock", "epoch_s")]
    return aggregate_per_window(events, 1, columns, F.count("*")).select(
        *columns, "epoch_s"
    )


def deduplicate_per_window(
    events: DataFrame,
    window_size: Seconds,
    keys: Sequence[str],
    *agg_exprs: Column,
    utc_offset: Seconds = 0,
) -> DataFrame:
    """Emit each key once per window, in the batch where it first appears. Use update mode."""
    timestamped_df = events.withColumn("batch_time", current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    aggregated_df = aggregate_per_window(
        timestamped_df, window_size, keys, *agg_exprs, is_new, utc_offset=utc_offset
    )
    return aggregated_df.filter("is_new").drop("is_new", "window")


def count_sliding_windows(
    job: StreamingJob,
    table: str,
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    delay: Seconds,
    finalize: Callable[[DataFrame], DataFrame],
) -> None:
    """Count events per key in sliding windows, and append each closed window to ``table`` once.

    ``finalize`` converts the output of ``windows.stretches`` for the closed windows into table
    rows. Each event updates a single pane, however many windows contain it, and each closed pane
    is written once. Events must have a ``newest_s`` column. An event more than ``delay`` behind it
    is assigned to the oldest open pane, so it counts only toward its windows that are still open.
    """

    def write_closed_windows(batch: MicroBatch) -> None:
        watermarks = batch.previous_watermark, batch.watermark
        last_written, last_closed = (
            windows.last_ended(lit(watermark).cast("bigint"))
            for watermark in watermarks
        )
        previous_spans = batch.logged(
            batch.rows.schema, lambda df: windows.after(df, last_written)
        )
        closed_spans = windows.up_to(
            batch.rows.unionByName(windows.after(previous_spans, last_written)),
            last_closed,
        )
        batch.append(**{table: finalize(windows.stretches(closed_spans, keys))})
        batch.log(windows.after(batch.rows, last_closed))

    clamped_events = events.withColumns(
        {
            "last_window": floor_div("epoch_s", windows.slide),
            "epoch_s": greatest("epoch_s", col("newest_s") - delay),
        }
    )
    count = F.count("*").alias("cnt")
    panes = aggregate_per_window(
        job.watermarked(clamped_events, delay),
        windows.pane,
        [*keys, "last_window"],
        count,
    )
    first_window = (windows.last_ended(col("epoch_s")) + 1).alias("first_window")
    stream = panes.select(*keys, "cnt", first_window, "last_window")
    job.for_each_batch(table, stream, write_closed_windows, due_every=windows.pane)


def upsert_windows(
    batch: MicroBatch,
    table: str,
    metrics_df: DataFrame,
    period: Seconds = DAY,
    combine: MergeFn | None = None,
) -> None:
    """Upsert by ``window_end``, or merge with ``combine``, into a table partitioned by ``period``."""
    updates_df = metrics_df.select(
        floor_to(unix_seconds("window_end"), period).alias("period"), "*"
    )
    batch.merge(table, "period", updates_df, combine or upsert_by("window_end"))


class PendingRows:
    """Rows buffered across batches until ``wait`` after their ``epoch_s`` (indefinitely if None).

    A batch loads only the rows that are expiring or whose key is in ``affected_keys``. A row is
    written to the changelog once when it is added, and again if it is removed before it expires.
    """

    def __init__(
        self,
        batch: MicroBatch,
        schema: StructType,
        affected_keys: DataFrame,
        wait: Seconds | None,
    ):
        self._batch = batch
        self._columns = schema.names
        self._wait = wait
        changelog_schema = StructType([*schema]).add("sign", "long")
        changelog_df = batch.logged(
            changelog_schema, lambda df: self._net(df, batch.previous_watermark)
        )
        is_expired = ~self.is_open(batch.watermark)
        affected_df = lookup_join(
            changelog_df.filter(~is_expired),
            affected_keys.distinct(),
            affected_keys.columns,
            "left_semi",
        )
        loaded_df = self._net(
            changelog_df.filter(is_expired).union(affected_df), batch.previous_watermark
        )
        self.taken = batch.hold_to_split(loaded_df.drop("sign"))

    def is_open(self, watermark: int) -> Column:
        """Return a predicate matching rows that have not expired at ``watermark``."""
        return (
            lit(True) if self._wait is None else col("epoch_s") > watermark - self._wait
        )

    def put_back(self, df: DataFrame) -> None:
        """Replace the :attr:`taken` rows in the buffer with the rows of ``df``."""
        retractions_df = self.taken.withColumn("sign", lit(-1))
        changes_df = retractions_df.union(df.select(*self._columns, lit(1)))
        self._batch.log(self._net(changes_df, self._batch.watermark))

    def _net(self, changelog_df: DataFrame, watermark: int) -> DataFrame:
        grouped = changelog_df.filter(self.is_open(watermark)).groupBy(*self._columns)
        return grouped.agg(F.sum("sign").alias("sign")).filter("sign != 0")


def resolve_follow_ups(batch: MicroBatch, pattern: FollowUpPattern) -> DataFrame:
    """Return the start events resolved by a batch from :func:`buffer_until_watermark`.

    An event is resolved once it is matched (``followed``) or times out. The rest stay pending.
    """
    follow_up_keys = batch.rows.filter(pattern.closes).select(*pattern.keys)
    pending = PendingRows(batch, batch.rows.schema, follow_up_keys, pattern.within)
    evaluated_df = batch.hold_to_split(pattern.judge(batch.rows.union(pending.taken)))
    is_pending = ~col("followed") & pending.is_open(batch.watermark)
    pending.put_back(evaluated_df.filter(is_pending))
    return evaluated_df.filter(~is_pending)


@dataclass(frozen=True)
class QuotaCounter:
    """Numbers the first ``limit`` events of each key and ``period`` in arrival order.

    The only state is a running count. It is unioned into the event stream, so each batch contains
    the updated totals for exactly the keys in that batch.
    """

    keys: Sequence[str]
    period: Seconds
    limit: int

    def track(self, events: DataFrame) -> DataFrame:
        """Union events with their running totals, as input for :meth:`numbered`. Use update mode."""
        totals = aggregate_per_window(
            events, self.period, self.keys, F.count("*").alias("total")
        )
        return events.drop("clock").unionByName(
            totals.drop("window"), allowMissingColumns=True
        )

    def numbered(self, batch: MicroBatch) -> DataFrame:
        """Return the batch's events that are within the limit, with a ``number`` column."""
        group_keys = [*self.keys, "period"]
        df = batch.rows.withColumn("period", floor_to("epoch_s", self.period))
        is_event = col("total").isNull()
        # An event whose period has expired has no total, so its number is null.
        prior_counts = df.groupBy(*group_keys).agg(
            (F.max("total") - count_if(is_event)).alias("earlier")
        )
        ranked_df = top_k(df.filter(is_event), group_keys, ["seq"], self.limit).join(
            prior_counts, group_keys
        )
        numbered_df = ranked_df.withColumn("number", col("earlier") + col("rank"))
        within_limit_df = numbered_df.filter(col("number") <= self.limit)
        return within_limit_df.drop("period", "total", "earlier", "rank")

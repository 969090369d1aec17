"""Micro-batch processing for ``foreachBatch`` queries, with idempotent writes.

Spark replays a micro-batch if the job stopped before it was committed. All writes here are keyed by
batch ID, so a retry writes only what the previous attempt did not.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptide import files
from shoptide.functions.times import CLOCK_RANGE, CLOCK_SHIFT, Seconds
from shoptide.session import changed_settings, run_concurrently
from shoptide.sinks.changes import ChangeLog, CompactFn
from shoptide.sinks.merged import MergeFn, MergedTable
from shoptide.sinks.snapshots import SnapshotStore
from shoptide.sinks.tables import append_batch, publish_routed, retract_rows

# Sentinel watermarks before the first event and after end of stream, with headroom against overflow.
_MIN_TIME = -(1 << 62)
_MAX_TIME = 1 << 62

_AQE_ENABLED_SETTING = "spark.sql.adaptive.enabled"
_OFFSET_LOG_VERSION = "v1"


class BatchHandler:
    """Runs ``batch_fn`` on each :class:`MicroBatch` of a query and manages the query's state.

    Carried-over rows expire only when the watermark reaches a multiple of ``due_every`` seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        state_dir: str,
        batch_fn: Callable[[MicroBatch], None],
        due_every: Seconds,
    ):
        self.spark = spark
        self.output = output
        self.state = state_dir
        self._step = batch_fn
        self._due_every = due_every
        self._adaptive = {_AQE_ENABLED_SETTING: spark.conf.get(_AQE_ENABLED_SETTING)}
        self._carries: dict[str, SnapshotStore] = {}
        self._logs: dict[str, ChangeLog] = {}
        self._merged: dict[str, MergedTable] = {}

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        """Process the batch, unless it is empty and no carried-over rows can have expired."""
        batch = MicroBatch(self, rows, batch_id)
        try:
            # The count materializes the cache, so Spark's state is fully updated exactly once.
            if batch.size or self._may_have_expired(batch_id):
                # Spark disables AQE for stateful streams. The batch function runs ordinary batch
                # queries and needs AQE to handle skewed joins.
                with changed_settings(rows.sparkSession, self._adaptive):
                    self._step(batch)
        finally:
            batch.release()

    def _may_have_expired(self, batch_id: int) -> bool:
        if batch_id == 0 or not files.exists(self.spark, f"{self.state}/carried"):
            return False
        previous_interval, current_interval = (
            self.watermark(i) // self._due_every for i in (batch_id - 1, batch_id)
        )
        return current_interval > previous_interval

    def watermark(self, batch_id: int) -> int:
        """Read a batch's watermark from the offset log, in Unix seconds.

        ``foreachBatch`` does not expose the watermark, but Spark saves it with the offsets before
        the batch starts, so a retry sees the same value.
        """
        entry = files.read_text(
            self.spark, f"{self.state}/checkpoint/offsets/{batch_id}"
        )
        version, metadata, *_ = entry.splitlines()
        if version != _OFFSET_LOG_VERSION:
            raise RuntimeError(
                f"cannot read the watermark from an offset log of version {version}"
            )
        watermark_ms = json.loads(metadata)["batchWatermarkMs"]
        if watermark_ms == 0:
            return _MIN_TIME
        watermark_s = watermark_ms // 1000 - CLOCK_SHIFT
        return _MAX_TIME if watermark_s > CLOCK_RANGE else watermark_s

    def carried(self, name: str) -> SnapshotStore:
        """Return the snapshot store for rows carried between batches under ``name``."""
        return self._carries.setdefault(
            name, SnapshotStore(self.spark, f"{self.state}/carried/{name}")
        )

    def log(self, name: str, schema: StructType) -> ChangeLog:
        """Return the changelog stored under ``name``."""
        log_dir = f"{self.state}/carried/{name}"
        return self._logs.setdefault(name, ChangeLog(self.spark, log_dir, schema))

    def merged(
        self, table: str, partition_column: str, schema: StructType
    ) -> MergedTable:
        """Return the merge target for an output table."""
        if table not in self._merged:
            path = f"{self.output}/{table}"
            self._merged[table] = MergedTable(
                self.spark, path, partition_column, schema
            )
        return self._merged[table]


class MicroBatch:
    """The ``rows`` of one micro-batch, with helpers for caching, state and output."""

    def __init__(self, handler: BatchHandler, rows: DataFrame, batch_id: int):
        self._handler = handler
        self._held: list[DataFrame] = []
        self.number = batch_id
        self.rows = self.hold(rows)

    @cached_property
    def size(self) -> int:
        """The batch's row count."""
        return self.rows.count()

    @cached_property
    def watermark(self) -> int:
        """The watermark in Unix seconds. Later batches contain no events older than this."""
        return self._handler.watermark(self.number)

    @cached_property
    def previous_watermark(self) -> int:
        """The previous batch's watermark."""
        return self._handler.watermark(self.number - 1) if self.number else _MIN_TIME

    @property
    def is_final(self) -> bool:
        """Whether the stream has ended, so that all windows and deadlines have expired."""
        return self.watermark == _MAX_TIME

    def just_passed(self, epoch_s: Column) -> Column:
        """Return a predicate for whether the watermark advanced past ``epoch_s`` in this batch."""
        return (epoch_s >= self.previous_watermark) & (epoch_s < self.watermark)

    def hold(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the batch ends."""
        self._held.append(rows.persist())
        return rows

    def hold_to_split(self, rows: DataFrame) -> DataFrame:
        """Cache rows used for both output and state. The final batch saves no state, so skips this."""
        return rows if self.is_final else self.hold(rows)

    def release(self) -> None:
        """Unpersist all DataFrames cached for the batch."""
        for cached_df in reversed(self._held):
            cached_df.unpersist()

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize ``rows`` in an intermediate table, which later batches replace."""
        return self._handler.carried(name).save(self.number, rows)

    def carried(self, schema: StructType, name: str = "open") -> DataFrame:
        """Read the latest snapshot of rows carried over from earlier batches."""
        return self._handler.carried(name).before(self.number, schema)

    def with_carried(self, rows: DataFrame, name: str = "open") -> DataFrame:
        """Union ``rows`` with the latest carried-over rows, which have the same schema."""
        return rows.unionByName(self.carried(rows.schema, name))

    def carry(self, rows: DataFrame, name: str = "open") -> None:
        """Save a small set of pending rows for the next batch, replacing the previous snapshot."""
        if not self.is_final:
            self._handler.carried(name).save(self.number, rows)

    def log(self, rows: DataFrame, name: str = "log") -> None:
        """Append this batch's state changes to a changelog, for state too large to :meth:`carry`."""
        if self.size and not self.is_final:
            self._handler.log(name, rows.schema).append(rows, self.number)

    def logged(
        self, schema: StructType, compact_fn: CompactFn, name: str = "log"
    ) -> DataFrame:
        """Read the changelog of earlier batches, partially compacted with ``compact_fn``."""
        changelog = self._handler.log(name, schema)
        changelog.compact(compact_fn, before=self.number)
        return changelog.read(before=self.number)

    def append(self, **tables: DataFrame) -> None:
        """Append rows to the named output tables."""
        writes = [
            partial(append_batch, df, f"{self._handler.output}/{table}", self.number)
            for table, df in tables.items()
        ]
        run_concurrently(self._handler.spark, *writes)

    def route(
        self, rows: DataFrame, routing_key: Column, tables: Mapping[str, str]
    ) -> None:
        """Append each row to the output table that ``tables`` maps its ``routing_key`` to."""
        output = self._handler.output
        batch_partition = f"batch={self.number}"
        output_dirs = {
            value: f"{output}/{table}/{batch_partition}"
            for value, table in tables.items()
        }
        publish_routed(rows, routing_key, output_dirs, scratch=self._handler.state)

    def retract(self, table: str, flagged_df: DataFrame) -> None:
        """Rewrite earlier batches of a table, removing rows flagged ``is_retracted``.

        ``flagged_df`` must contain every row of the affected batches.
        """
        # Stage the rows first, so they remain available if the rewrite is interrupted and retried.
        staged_df = self._handler.carried(f"retracted_{table}").save(
            self.number, flagged_df
        )
        retract_rows(staged_df, f"{self._handler.output}/{table}")

    def merge(
        self, table: str, partition_column: str, changes: DataFrame, merge_fn: MergeFn
    ) -> None:
        """Merge ``changes`` into an output table whose partitions are small."""
        self._handler.merged(table, partition_column, changes.schema).merge(
            changes, merge_fn, self.number
        )

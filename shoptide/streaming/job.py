"""A streaming job: a group of streaming queries that share one output directory.

The directory holds the job's output tables, rejected rows in ``quarantine``, late rows in ``late``
and accepted rows in ``events``. The checkpoints from which the next run resumes are stored under
``_state``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptide import files
from shoptide.functions.times import CLOCK_RANGE, CLOCK_SHIFT, Seconds
from shoptide.session import (
    use_default_settings,
    is_local_mode,
    get_shuffle_partitions,
    limit_task_size,
)
from shoptide.sinks.tables import read_table
from shoptide.sources.feeds import Feed
from shoptide.sources.inputs import Source, read_raw_lines, validate_rows
from shoptide.sources.scans import FileScanner, number_lines
from shoptide.sources.topics import FolderTopic, KafkaTopic, number_records
from shoptide.streaming.intake import AdmissionPolicy, IntakeRouter
from shoptide.streaming.micro_batch import BatchHandler, MicroBatch
from shoptide.streaming.pace import Pace

_LOG = logging.getLogger(__name__)

# Heartbeat time that marks the end of the stream, thousands of years after any possible event.
_END_OF_STREAM_TIME = 2 * CLOCK_RANGE
_LINES_PER_BATCH = 1 << 40
# Increment on incompatible state changes, so that older output directories are rejected.
_STATE_LAYOUT_VERSION = 2
# Seconds to wait on one query before polling the others.
_POLL_INTERVAL = 10
# Always false, but the optimizer can neither constant-fold it nor push anything past it.
_NON_FOLDABLE_FALSE = "spark_partition_id() < 0"

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_SETTINGS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STREAMING_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}
# On local disk, the default checkpoint file manager spawns several processes per file rename,
# and Hadoop already writes a checksum alongside each file.
_LOCAL_DISK_SETTINGS = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    f"{_STREAMING_CONF_PREFIX}.checkpoint.fileChecksum.enabled": "false",
}
# No-data micro-batches only evict state, which in update mode can wait for the next batch with data.
_UPDATE_MODE_SETTINGS = {
    f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": "false"
}


class _QuerySpec(NamedTuple):
    writer: DataStreamWriter
    settings: Mapping[str, str]


def send_heartbeat(spark: SparkSession, output: str, *, epoch_s: int) -> None:
    """Advance a streaming job's event time to ``epoch_s``, so deadlines expire on an idle feed."""
    files.write_text_if_absent(
        spark, f"{output}/_state/heartbeats/{epoch_s}", str(epoch_s)
    )


class StreamingJob:
    """Registers a job's sources and sinks, then runs them as checkpointed streaming queries.

    ``rules`` are the settings that the saved state depends on. They are recorded on the first run,
    and resuming with different values raises an error.
    """

    def __init__(
        self, spark: SparkSession, output: str, pace: Pace, **rules: int | str
    ):
        self.spark = spark
        self.output = output
        self.scanner = FileScanner(
            spark, True, pace.files_per_batch, pace.messages_per_batch
        )
        self._pace = pace
        self._rules = rules | {"layout": _STATE_LAYOUT_VERSION}
        self._state = f"{output}/_state"
        self._stages: list[list[_QuerySpec]] = [[]]
        self._warned_up_to: dict[str, int] = {}
        self._backlog_bytes = 0
        self._is_one_pass = files.exists(spark, f"{self._state}/one_pass") or (
            pace.is_last_batch and not files.exists(spark, f"{self._state}/rules.json")
        )

    def open(self, name: str, feed: Feed, needs_seq: bool = True) -> DataFrame:
        """Open source ``name`` as a stream: typed rows for a table, otherwise ``seq`` and ``line``.

        Text files and Kafka records have no ``seq``. If ``needs_seq`` is set, their lines are first
        numbered and written to a landing table, which costs an extra write.
        """
        source = Source.parse(name)
        # State size is known only for a final batch; other jobs keep their partition count permanently.
        if self._pace.is_last_batch and self._is_one_pass and source.kind != "topic":
            self._backlog_bytes += files.get_glob_size_bytes(
                self.spark, source.location
            )
        if source.kind == "table":
            return self.scanner.table(source.location, feed.schema)
        if source.kind == "raw":
            return read_raw_lines(self.scanner, source.location, feed)
        if source.kind == "topic":
            start_offset_path = f"{self._state}/{feed.name}.start"
            lines = source.topic.tail(self.scanner, self._pace.start, start_offset_path)
        else:
            lines = self.scanner.text(source.location)
        if "seq" in lines.columns:
            return lines
        if not needs_seq:
            return lines.select(lit(None).cast("bigint").alias("seq"), "line")
        landing_table = f"{feed.name}_lines"
        assign_seq = number_records if source.kind == "topic" else number_lines

        def write_landing_batch(batch: MicroBatch) -> None:
            batch.append(
                **{
                    landing_table: assign_seq(
                        batch.rows, batch.number * _LINES_PER_BATCH
                    )
                }
            )

        self.for_each_batch(landing_table, lines, write_landing_batch)
        return self.follow(landing_table, "seq bigint, line string")

    def read(
        self,
        name: str,
        feed: Feed,
        required: Sequence[str] = (),
        admission: AdmissionPolicy | None = None,
        needs_seq: bool = False,
    ) -> DataFrame:
        """Return a stream of the source's valid events.

        Malformed lines and rows missing their event time or a ``required`` column are written to
        ``quarantine/<feed>`` with a reason. Event-time jobs pass an ``admission`` policy, which sends
        events through an :class:`IntakeRouter`. Unless the policy has an audit, that extra write is
        skipped when the job reads all of its input in one batch, since no event can then be late.
        """
        source_df = self.open(name, feed, needs_seq)
        validation = validate_rows(
            source_df, feed, [*required, feed.time_column], self._pace.most_ahead
        )
        if admission is None or (self._is_one_pass and not admission.audit):
            self.append(f"quarantine/{feed.name}", validation.rejected)
            events = validation.accepted.withColumn(
                "newest_s", lit(None).cast("bigint")
            )
        else:
            query_name = f"intake_{feed.name}"
            state_dir = f"{self._state}/{query_name}"
            router = IntakeRouter(
                self.spark, state_dir, feed, admission, self._pace.longest_gap
            )
            intake_df = validation.judged.unionByName(
                self._heartbeats(), allowMissingColumns=True
            )
            self.for_each_batch(query_name, intake_df, router.take)
            events = self.follow(
                f"events/{feed.name}", f"{feed.schema}, newest_s bigint"
            )
        return events if admission and admission.stamped else events.drop("newest_s")

    def follow(self, table: str, schema: str) -> DataFrame:
        """Stream one of the job's output tables, starting a new stage for downstream queries."""
        self._stages.append([])
        files.make_directory(self.spark, f"{self.output}/{table}")
        return FileScanner(self.spark, streaming=True).table(
            f"{self.output}/{table}", schema
        )

    def watermarked(self, events: DataFrame, delay: Seconds) -> DataFrame:
        """Add a ``clock`` timestamp derived from ``epoch_s`` and watermark it with ``delay``.

        Heartbeats advance the watermark and are then filtered out. ``clock`` is shifted forward by
        ``CLOCK_SHIFT``; ``epoch_s`` keeps the actual event time.
        """
        heartbeats = self._heartbeats().selectExpr(
            f"timestamp_seconds(heartbeat_s + {CLOCK_SHIFT}) AS clock",
            "true AS is_heartbeat",
        )
        clamped_time = expr(f"least(greatest(epoch_s, -{CLOCK_RANGE}), {CLOCK_RANGE})")
        clock = timestamp_seconds(clamped_time + CLOCK_SHIFT)
        combined_df = events.withColumn("clock", clock).unionByName(
            heartbeats, allowMissingColumns=True
        )
        # Spark replans each batch and prunes the empty side of the union. Making all columns
        # nullable keeps the state schema stable regardless. Filters must also not be pushed below
        # the watermark, where they would drop the heartbeats.
        nullable_exprs = [
            f"IF({_NON_FOLDABLE_FALSE}, NULL, {name}) AS {name}"
            for name in combined_df.columns
        ]
        return (
            combined_df.selectExpr(*nullable_exprs)
            .withWatermark("clock", f"{delay} seconds")
            .filter(f"is_heartbeat IS NULL OR {_NON_FOLDABLE_FALSE}")
            .drop("is_heartbeat")
        )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append a stream of finalized rows to an output table."""
        writer = rows.writeStream.format("parquet").option(
            "path", f"{self.output}/{table}"
        )
        self._add(table, writer, "append")

    def publish(self, messages: DataFrame, topic: KafkaTopic | FolderTopic) -> None:
        """Publish a stream to a topic with at-least-once delivery; a crash may cause duplicates."""
        self._add(f"topic-{topic.name}", topic.sink(messages), "append")

    def for_each_batch(
        self,
        name: str,
        rows: DataFrame,
        batch_fn: Callable[[MicroBatch], None],
        output_mode: str = "append",
        condense: Callable[[DataFrame], DataFrame] | None = None,
        due_every: Seconds | None = None,
    ) -> None:
        """Run ``batch_fn`` on each micro-batch, for operations that need a batch DataFrame.

        Each batch is cached, after being reduced by ``condense`` if given. Empty batches trigger
        ``batch_fn`` once per ``due_every`` seconds of event time, to finalize carried-over rows.
        The default is every second in append mode and never in update mode.
        """
        state_dir = f"{self._state}/{name}"
        handler = BatchHandler(
            self.spark, self.output, state_dir, batch_fn, due_every or 1
        )

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler.handle(condense(batch_df) if condense else batch_df, batch_id)

        skip_no_data_batches = output_mode == "update" and due_every is None
        self._add(
            name,
            rows.writeStream.foreachBatch(handle_batch),
            output_mode,
            skip_no_data_batches,
        )

    def run(self) -> None:
        """Run the job until its stop condition is met."""
        self._check_resumable()
        if self._pace.until == "stopped":
            all_queries = [query for stage in self._stages for query in stage]
            self._run_together(
                all_queries, processingTime=f"{self._pace.refresh} seconds"
            )
            return
        if not self._pace.is_last_batch:
            self._catch_up()
        if self._pace.until == "closed":
            send_heartbeat(self.spark, self.output, epoch_s=_END_OF_STREAM_TIME)
            self._catch_up()

    def table(self, table: str, schema: str) -> DataFrame:
        """Read the current contents of an output table."""
        return read_table(self.spark, f"{self.output}/{table}", schema)

    def tables(self, tables: Iterable[str], schema: str) -> DataFrame:
        """Read and union output tables that share a schema."""
        return reduce(
            DataFrame.unionByName, [self.table(table, schema) for table in tables]
        )

    def _heartbeats(self) -> DataFrame:
        heartbeat_dir = f"{self._state}/heartbeats"
        files.make_directory(self.spark, heartbeat_dir)
        return self.spark.readStream.text(heartbeat_dir).selectExpr(
            "BIGINT(value) AS heartbeat_s"
        )

    def _check_resumable(self) -> None:
        if self._is_one_pass:
            files.write_text_if_absent(self.spark, f"{self._state}/one_pass", "")
        rules_path = f"{self._state}/rules.json"
        if not files.write_text_if_absent(
            self.spark, rules_path, json.dumps(self._rules)
        ):
            saved_rules = json.loads(files.read_text(self.spark, rules_path))
            if saved_rules != self._rules:
                raise ValueError(
                    f"{self.output} was started with {saved_rules}, not {self._rules}"
                )
        is_closed = files.exists(
            self.spark, f"{self._state}/heartbeats/{_END_OF_STREAM_TIME}"
        )
        if is_closed and self._pace.until != "closed":
            raise ValueError(
                f"the job in {self.output} was closed and takes no more events"
            )

    def _add(
        self,
        name: str,
        writer: DataStreamWriter,
        output_mode: str,
        skip_no_data_batches: bool = False,
    ) -> None:
        writer = (
            writer.outputMode(output_mode)
            .queryName(f"{self.output}/{name}")
            .option("checkpointLocation", f"{self._state}/{name}/checkpoint")
        )
        shuffle_partitions = str(get_shuffle_partitions(self.spark))
        settings = _STATE_SETTINGS | {
            "spark.sql.shuffle.partitions": shuffle_partitions
        }
        if is_local_mode(self.spark) and files.is_on_local_disk(
            self.spark, self.output
        ):
            settings |= _LOCAL_DISK_SETTINGS
        if skip_no_data_batches:
            settings |= _UPDATE_MODE_SETTINGS
        self._stages[-1].append(_QuerySpec(writer, settings))

    def _catch_up(self) -> None:
        # File splits are sized from the session config at each batch, not at query start.
        with limit_task_size(self.spark, stored_bytes=self._backlog_bytes):
            for stage in self._stages:
                self._run_together(stage, availableNow=True)

    def _run_together(self, queries: Sequence[_QuerySpec], **trigger) -> None:
        """Start ``queries`` and await termination. If one fails, stop the others and raise."""
        started: list[StreamingQuery] = []
        try:
            # Start in reverse order: quarantine queries are registered first but do the least work.
            for writer, settings in reversed(queries):
                with use_default_settings(self.spark, settings):
                    started.append(writer.trigger(**trigger).start())
            running = started
            while running:
                still_running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_INTERVAL)
                ]
                for query in running:
                    self._warn_about_late_events(query)
                running = still_running
        finally:
            for query in started:
                query.stop()

    def _warn_about_late_events(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            has_dropped_rows = any(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            )
            if has_dropped_rows and progress.batchId > self._warned_up_to.get(
                progress.name, -1
            ):
                self._warned_up_to[progress.name] = progress.batchId
                message = "batch %d of %s left out events that came later than its delay allows"
                _LOG.warning(message, progress.batchId, progress.name)

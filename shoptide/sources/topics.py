"""Text message topics backed by Kafka, or by a directory when no broker is available."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from shoptide import files
from shoptide.operators.ordered import OrderedWindow
from shoptide.sinks.tables import (
    append_batch,
    materialize,
    get_next_batch_id,
    read_table,
)
from shoptide.sources.scans import FileScanner

KAFKA_SCHEME = "kafka://"

_RECORD_ORDER = ("sent_us", "partition", "offset")
_MESSAGE_SCHEMA = "seq bigint, topic string, key string, value string"


def number_records(records: DataFrame, first: int = 0) -> DataFrame:
    """Assign ``seq`` to materialized Kafka records, ordered by timestamp, partition and offset.

    Offsets alone are not enough, because they lag behind in low-traffic partitions.
    """
    numbered_df = OrderedWindow.by(records, [], _RECORD_ORDER).with_number("seq").rows
    return numbered_df.select((col("seq") - 1 + first).alias("seq"), "line")


def _with_message_key(messages: DataFrame) -> DataFrame:
    key = col("key") if "key" in messages.columns else lit(None)
    return messages.withColumn("key", key.cast("string"))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath."""

    brokers: str
    name: str
    connector: str = "kafka"

    def reader_options(
        self, starting_offsets: str, messages_per_batch: int | None = None
    ) -> dict[str, str]:
        """Build connector options to read from ``starting_offsets`` (``latest`` or ``earliest``)."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
        }
        if messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(messages_per_batch)
        return options

    def read(self, spark: SparkSession, identified: bool = False) -> DataFrame:
        """Read all retained lines. ``seq`` is a row number, or a stable ID if ``identified``."""
        options = self.reader_options("earliest")
        records = self._decoded(spark.read.load(format=self.connector, **options))
        if identified:
            record_id = xxhash64(lit(self.name), "partition", "offset")
            return records.select(record_id.alias("seq"), "line")
        return number_records(materialize(records, "records"))

    def tail(
        self, scanner: FileScanner, starting_offsets: str, start_offset_path: str
    ) -> DataFrame:
        """Stream records for :func:`number_records`. The connector tracks its own offsets."""
        options = self.reader_options(starting_offsets, scanner.messages_per_batch)
        return self._decoded(
            scanner.spark.readStream.load(format=self.connector, **options)
        )

    def send(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` and optional ``key``. Task retries may cause duplicates."""
        writer = _with_message_key(messages).select("key", "value").write
        writer.save(format=self.connector, mode="append", **self._writer_options)

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that is the streaming equivalent of :meth:`send`."""
        writer = _with_message_key(messages).select("key", "value").writeStream
        return writer.format(self.connector).options(**self._writer_options)

    @property
    def _writer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, "topic": self.name}

    @staticmethod
    def _decoded(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "unix_micros(timestamp) AS sent_us",
            "partition",
            "offset",
            "STRING(value) AS line",
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as a table under ``folder``. Each send gets a sequential ``delivery`` ID."""

    folder: str
    name: str

    @property
    def path(self) -> str:
        """The path of the topic's table."""
        return f"{self.folder}/{self.name}"

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read all messages as ``seq``, ``topic``, ``key`` and ``value``."""
        return read_table(spark, self.path, _MESSAGE_SCHEMA)

    def read(self, spark: SparkSession, identified: bool = False) -> DataFrame:
        """Read all lines. The producer's ``seq`` serves as both sort key and ID."""
        return self.messages(spark).select("seq", col("value").alias("line"))

    def tail(
        self, scanner: FileScanner, starting_offsets: str, start_offset_path: str
    ) -> DataFrame:
        """Stream lines, saving the first run's starting ``delivery`` to ``start_offset_path``."""
        spark = scanner.spark
        files.make_directory(spark, self.path)
        first_delivery_id = (
            get_next_batch_id(spark, self.path) if starting_offsets == "latest" else 0
        )
        files.write_text_if_absent(spark, start_offset_path, str(first_delivery_id))
        messages = scanner.table(self.path, f"{_MESSAGE_SCHEMA}, delivery bigint")
        filtered_df = messages.filter(
            col("delivery") >= int(files.read_text(spark, start_offset_path))
        )
        return filtered_df.select("seq", col("value").alias("line"))

    def send(self, messages: DataFrame) -> None:
        """Atomically append the rows' ``seq``, ``value`` and optional ``key``."""
        delivery_id = lit(get_next_batch_id(messages.sparkSession, self.path)).cast(
            "bigint"
        )
        metadata = {"topic": lit(self.name), "delivery": delivery_id}
        append_batch(
            _with_message_key(messages)
            .select("seq", "key", "value")
            .withColumns(metadata),
            self.path,
        )

    def sink(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes each micro-batch. A batch may be resent after a crash."""
        return messages.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.send(batch_df)
        )


def topic_on(broker: str, name: str) -> KafkaTopic | FolderTopic:
    """Return the topic ``name`` on ``broker``, either ``kafka://host:port,...`` or a directory."""
    if broker.startswith(KAFKA_SCHEME):
        return KafkaTopic(broker.removeprefix(KAFKA_SCHEME), name)
    return FolderTopic(broker, name)

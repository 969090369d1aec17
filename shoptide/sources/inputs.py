"""Resolve, read and validate job inputs.

An input is specified as a path with an optional source prefix:

``table:PATH``
    Parquet with the feed's typed columns.
``raw:PATH``
    Parquet with the feed's unparsed lines.
``text:PATH``
    Text files with one event per line.
``topic:BROKER/NAME``
    A message topic, where the broker is ``kafka://host:port`` or a directory.

A path without a prefix is read as a typed table, unless the job documents a default of raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptide.functions.times import TICKS_PER_SECOND, Seconds
from shoptide.sources.feeds import Feed
from shoptide.sources.scans import FileScanner, assign_stable_line_ids, number_lines
from shoptide.sources.topics import FolderTopic, KafkaTopic, topic_on

_SOURCE_KINDS = ("table", "raw", "text", "topic")


@dataclass(frozen=True)
class Source:
    """An input's kind and location."""

    kind: str
    location: str

    @classmethod
    def parse(cls, name: str, bare: str = "table") -> Source:
        """Parse ``kind:location``, using ``bare`` as the kind if there is no recognized prefix."""
        kind, separator, location = name.partition(":")
        return (
            cls(kind, location)
            if separator and kind in _SOURCE_KINDS
            else cls(bare, name)
        )

    @property
    def topic(self) -> KafkaTopic | FolderTopic:
        """The topic referenced by a ``topic:`` source."""
        broker, _, name = self.location.rpartition("/")
        return topic_on(broker, name)


def default_to_raw_source(name: str) -> str:
    """Prefix ``name`` with ``raw:`` unless it already has a source prefix."""
    source = Source.parse(name, bare="raw")
    return f"{source.kind}:{source.location}"


def read_raw_lines(scanner: FileScanner, path: str, feed: Feed) -> DataFrame:
    """Read a feed's rows from a raw table as ``seq`` and ``line`` columns."""
    raw_df = scanner.table(path, feed.raw_schema)
    if "feed" in raw_df.columns:
        raw_df = raw_df.filter(col("feed") == feed.name).drop("feed")
    return raw_df.toDF("seq", "line")


@dataclass(frozen=True)
class ValidationResult:
    """A feed's rows split into accepted and rejected records. Rejected records have a ``reason``.

    ``judged`` contains all rows, with a null ``reason`` for the valid ones.
    """

    accepted: DataFrame
    rejected: DataFrame
    judged: DataFrame


def validate_rows(
    rows: DataFrame,
    feed: Feed,
    required: Sequence[str] = (),
    most_ahead: Seconds | None = None,
) -> ValidationResult:
    """Decode ``rows`` if they are raw lines, and reject those with a null ``required`` column.

    If ``most_ahead`` is set, also reject events more than that many seconds in the future.
    """
    rules = {f"missing_{name}": f"{name} IS NOT NULL" for name in required}
    if most_ahead is not None:
        max_epoch_s = f"(unix_seconds(current_timestamp()) + {most_ahead})"
        ticks_per_second = TICKS_PER_SECOND[feed.time_column]
        rules["future_time"] = (
            f"{feed.time_column} <= {max_epoch_s} * {ticks_per_second}"
        )
    conditions = list(rules.values())
    reasons = [
        f"IF({condition}, NULL, '{reason}')" for reason, condition in rules.items()
    ]
    source_cols = list(feed.columns)
    if "line" in rows.columns:
        rows = feed.decode(rows)
        source_cols = ["seq", "line"]
        conditions.insert(0, "reason IS NULL")
        reasons.insert(0, "reason")

    is_valid = " AND ".join(conditions) or "true"
    first_reason = f"coalesce({', '.join([*reasons, 'STRING(NULL)'])}) AS reason"
    return ValidationResult(
        accepted=rows.filter(is_valid).selectExpr(*feed.columns),
        rejected=rows.filter(f"NOT ({is_valid})").selectExpr(
            *source_cols, first_reason
        ),
        judged=rows.selectExpr(
            *dict.fromkeys([*feed.columns, *source_cols]), first_reason
        ),
    )


def open_stored(spark: SparkSession, name: str, feed: Feed) -> DataFrame:
    """Batch-read the input ``name``: typed rows for a table, otherwise ``seq`` and ``line``."""
    source = Source.parse(name)
    scanner = FileScanner(spark)
    if source.kind == "table":
        scanner.check(source.location, feed.schema)
        return scanner.table(source.location, feed.schema)
    if source.kind == "raw":
        scanner.check(source.location, feed.raw_schema)
        return read_raw_lines(scanner, source.location, feed)
    if source.kind == "topic":
        return source.topic.read(spark)
    return number_lines(scanner.text(source.location))


def read_stored(
    spark: SparkSession, name: str, feed: Feed, required: Sequence[str] = ()
) -> ValidationResult:
    """Batch-read and validate the events currently in the input ``name``."""
    return validate_rows(open_stored(spark, name, feed), feed, required)


def read_with_stable_ids(
    spark: SparkSession, name: str, feed: Feed, required: Sequence[str] = ()
) -> ValidationResult:
    """Like :func:`read_stored`, but with row IDs that are stable across runs.

    Text lines and Kafka records are normally renumbered on each read. Here their ``seq`` is a hash
    of their source position instead, so it does not reflect arrival order.
    """
    source = Source.parse(name)
    if source.kind == "text":
        return validate_rows(
            assign_stable_line_ids(FileScanner(spark).text(source.location)),
            feed,
            required,
        )
    if source.kind == "topic":
        return validate_rows(source.topic.read(spark, identified=True), feed, required)
    return read_stored(spark, name, feed, required)


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Load a feed's typed table from ``data_dir``."""
    return FileScanner(spark).table(table_path(data_dir, feed.name), feed.schema)

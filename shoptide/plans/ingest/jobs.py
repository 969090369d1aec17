"""Jobs that parse raw lines into typed tables and publish typed tables as messages.

A typed table has its feed's columns, so it can be used as input to any other job, plus the event
time as the timestamp column ``ts``. A bare path for ``lines`` is read as a table of raw lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from shoptide.session import run_concurrently
from shoptide.sinks.tables import overwrite_table
from shoptide.sources.delimited import encode_delimited, encoding_error_reason
from shoptide.sources.feeds import (
    FEED_LINE_SCHEMA,
    FEEDS,
    LINE_FEEDS,
    REQUEST,
    SUB_ORDER,
    USER_BEHAVIOR,
    Feed,
    build_request_feed,
)
from shoptide.sources.inputs import (
    open_stored,
    default_to_raw_source,
    read_stored,
    validate_rows,
)
from shoptide.sources.topics import topic_on
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, LONG_WAIT_SECONDS, Pace

# Source topic for the item leaderboard.
BEHAVIOR_TOPIC = "hotitems"

QUARANTINE_SCHEMA = f"{FEED_LINE_SCHEMA}, outcome string"


def _with_timestamp(df: DataFrame, feed: Feed) -> DataFrame:
    return df.select("*", feed.timestamp)


def _ingest_batch(
    spark: SparkSession, source: str, output: str, feed: Feed
) -> DataFrame:
    raw = open_stored(spark, source, feed)
    validated = validate_rows(raw.distinct() if feed == SUB_ORDER else raw, feed)
    table, _ = run_concurrently(
        spark,
        lambda: overwrite_table(
            _with_timestamp(validated.accepted, feed), f"{output}/{feed.name}"
        ),
        lambda: overwrite_table(validated.rejected, f"{output}/quarantine/{feed.name}"),
    )
    return table


def _ingest_stream(job: StreamingJob, source: str, feed: Feed) -> DataFrame:
    raw = job.open(source, feed)
    if feed == SUB_ORDER:
        with_processing_time = raw.withColumn("clock", current_timestamp())
        watermarked = with_processing_time.withWatermark(
            "clock", f"{LONG_WAIT_SECONDS} seconds"
        )
        raw = watermarked.dropDuplicatesWithinWatermark(["seq"]).drop("clock")
    validated = validate_rows(raw, feed)
    job.append(feed.name, _with_timestamp(validated.accepted, feed))
    job.append(f"quarantine/{feed.name}", validated.rejected)
    job.run()
    return job.table(feed.name, f"{feed.schema}, ts timestamp")


def ingest(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    feed: str,
    time_zone: str = "UTC",
    pace: Pace | None = None,
) -> DataFrame:
    """Load one feed's raw lines into a table named after it, and invalid lines into ``quarantine``.

    Without ``pace``, a batch job overwrites both tables; with it, a streaming job appends new
    lines. Order messages are deduplicated. ``time_zone`` is the time zone of the web server log.
    """
    if feed not in FEEDS:
        raise ValueError(f"{feed!r} is not one of {', '.join(FEEDS)}")
    feed_spec = build_request_feed(time_zone) if feed == REQUEST.name else FEEDS[feed]
    if pace is None:
        table = _ingest_batch(spark, default_to_raw_source(lines), output, feed_spec)
    else:
        table = _ingest_stream(
            StreamingJob(spark, output, pace), default_to_raw_source(lines), feed_spec
        )
    return table.select(
        ["ts" if name == feed_spec.time_column else name for name in feed_spec.columns]
    )


def _route_batch(batch: MicroBatch) -> None:
    tables = {}
    is_known_feed = (
        col("feed").isin([feed.name for feed in LINE_FEEDS]).eqNullSafe(True)
    )
    rejected = [
        batch.rows.filter(~is_known_feed).withColumn("reason", lit("unknown_feed"))
    ]
    for feed in LINE_FEEDS:
        validated = validate_rows(batch.rows.filter(col("feed") == feed.name), feed)
        tables[feed.name] = _with_timestamp(validated.accepted, feed)
        rejected.append(validated.rejected.withColumn("feed", lit(feed.name)))
    quarantine = reduce(DataFrame.unionByName, rejected).withColumnRenamed(
        "reason", "outcome"
    )
    batch.append(quarantine=quarantine, **tables)


def ingest_feeds(
    spark: SparkSession, feed_line: str, output: str, *, pace: Pace = UNTIL_CAUGHT_UP
) -> DataFrame:
    """Route mixed raw lines to one typed table per feed, and invalid lines to ``quarantine``.

    Each line is written exactly once, even if the job is interrupted. Returns every line found in
    the output tables with its ``outcome``.
    """
    job = StreamingJob(spark, output, pace)
    job.for_each_batch(
        "routing", job.scanner.table(feed_line, FEED_LINE_SCHEMA), _route_batch
    )
    job.run()
    accepted = [
        job.table(feed.name, feed.schema).select(
            "seq", lit(feed.name).alias("feed"), lit("accepted").alias("outcome")
        )
        for feed in LINE_FEEDS
    ]
    return reduce(
        DataFrame.unionByName,
        accepted,
        job.table("quarantine", QUARANTINE_SCHEMA).drop("line"),
    )


def behavior_topic_publish(
    spark: SparkSession,
    user_behavior: str,
    output: str,
    *,
    broker: str,
    topic: str = BEHAVIOR_TOPIC,
) -> DataFrame:
    """Publish stored behavior events to a topic as delimited text, and return the messages.

    ``broker`` is ``kafka://host:port`` or a directory. Rows that cannot be encoded are written to
    ``quarantine``.
    """
    fields = USER_BEHAVIOR.fields
    events = read_stored(spark, user_behavior, USER_BEHAVIOR).accepted
    validated = events.withColumn("reason", encoding_error_reason(fields))
    messages = validated.filter("reason IS NULL").select(
        "seq", lit(topic).alias("topic"), encode_delimited(fields).alias("value")
    )
    rejected = validated.filter("reason IS NOT NULL")
    run_concurrently(
        spark,
        lambda: topic_on(broker, topic).send(messages),
        lambda: overwrite_table(rejected, f"{output}/quarantine/{USER_BEHAVIOR.name}"),
    )
    return messages


def behavior_topic_tail(
    spark: SparkSession,
    broker: str,
    output: str,
    *,
    topic: str = BEHAVIOR_TOPIC,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Consume a behavior topic into the ``user_behavior`` table, which feeds the streaming jobs.

    The first run starts at the topic's latest offsets; later runs resume where the last one stopped.
    """
    return ingest(
        spark, f"topic:{broker}/{topic}", output, feed=USER_BEHAVIOR.name, pace=pace
    )

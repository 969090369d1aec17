"""Tests for topic producers and consumers. Directories and a fake connector replace Kafka."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource

from shoptide.plans.ingest.jobs import behavior_topic_publish, behavior_topic_tail
from shoptide.plans.items.jobs import hot_items
from shoptide.sources import inputs
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.inputs import Source
from shoptide.sources.topics import FolderTopic, KafkaTopic
from shoptide.streaming.job import StreamingJob
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, Pace
from tests.helpers import (
    MIDNIGHT,
    assert_rows,
    append_rows,
    create_df,
    numbered,
    collect_rows,
)


def test_tail_skips_backlog_and_resumes_from_checkpoint(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "broker"), "views")

    def send_and_tail(*seqs):
        for seq in seqs:
            topic.send(
                create_df(spark, "seq bigint, value string", [(seq, f"1,2,3,pv,{seq}")])
            )
        return behavior_topic_tail(
            spark, topic.folder, str(tmp_path / "out"), topic="views"
        )

    assert_rows(send_and_tail(1, 2), [])
    assert_rows(send_and_tail(3), [(3, 1, 2, 3, "pv", 3)])
    assert_rows(send_and_tail(4, 5).select("seq"), [(3,), (4,), (5,)])


def test_hot_items_replays_published_messages(spark, tmp_path):
    rows = numbered([(1, 7, 1, "pv", MIDNIGHT)] * 2 + [(None, 8, 1, "pv", MIDNIGHT)])
    source = append_rows(tmp_path, "user_behavior", rows)
    broker = str(tmp_path / "broker")
    behavior_topic_publish(spark, source, str(tmp_path / "publisher"), broker=broker)
    quarantine = spark.read.parquet(
        str(tmp_path / "publisher/quarantine/user_behavior")
    )
    assert_rows(quarantine, [(*rows[2], "missing_user_id")])

    run_options = Pace("closed", start="earliest")
    ranking = hot_items(
        spark,
        f"topic:{broker}/hotitems",
        str(tmp_path / "board"),
        slide=3600,
        pace=run_options,
    )
    assert_rows(ranking, [(MIDNIGHT + 3600, 1, 7, 2)])


@pytest.fixture
def fake_topic(spark, tmp_path, monkeypatch) -> KafkaTopic:
    """Return a topic using a fake, file-backed connector that accepts Kafka options.

    A message's key is its partition ID, and its position in the file is used as its timestamp.
    """

    def get_log_path(options, topic_option):
        return (
            tmp_path / f"{options['kafka.bootstrap.servers']}-{options[topic_option]}"
        )

    def read_records(options, start=0, end=None):
        records = list(
            map(json.loads, get_log_path(options, "subscribe").read_text().splitlines())
        )
        keys = [int(key or 0) for key, _ in records]
        return sorted(
            (
                keys[i],
                keys[:i].count(keys[i]),
                datetime.fromtimestamp(i, UTC),
                value.encode(),
            )
            for i, (_, value) in list(enumerate(records))[start:end]
        )

    def append_records(options, rows):
        with get_log_path(options, "topic").open("a") as log_file:
            log_file.writelines(json.dumps([row.key, row.value]) + "\n" for row in rows)
        return datasource.WriterCommitMessage()

    class OptionsMixin:
        def __init__(self, options):
            self.options = options

    class Reader(OptionsMixin, datasource.DataSourceReader):
        def read(self, partition):
            yield from read_records(self.options)

    class StreamReader(OptionsMixin, datasource.DataSourceStreamReader):
        def initialOffset(self):
            return (
                self.latestOffset()
                if self.options["startingOffsets"] == "latest"
                else {"at": 0}
            )

        def latestOffset(self):
            return {"at": len(read_records(self.options))}

        def partitions(self, start, end):
            return [datasource.InputPartition((start["at"], end["at"]))]

        def read(self, partition):
            yield from read_records(self.options, *partition.value)

    class Writer(OptionsMixin, datasource.DataSourceWriter):
        def write(self, rows):
            return append_records(self.options, rows)

    class StreamWriter(OptionsMixin, datasource.DataSourceStreamWriter):
        def write(self, rows):
            return append_records(self.options, rows)

    class FakeKafkaDataSource(datasource.DataSource):
        @classmethod
        def name(cls):
            return "fake_kafka"

        def schema(self):
            return "partition int, offset bigint, timestamp timestamp, value binary"

        def reader(self, schema):
            return Reader(self.options)

        def streamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

        def streamWriter(self, schema, overwrite):
            return StreamWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    topic = KafkaTopic("broker.example", "views", connector="fake_kafka")
    monkeypatch.setattr(inputs, "topic_on", lambda broker, name: topic)
    return topic


def test_message_round_trips_through_connector(spark, fake_topic):
    fake_topic.send(create_df(spark, "seq bigint, value string", [(9, "1,7,2,pv,5")]))
    assert_rows(fake_topic.read(spark), [(0, "1,7,2,pv,5")])


def test_kafka_tail_resumes_and_keeps_order_across_skewed_partitions(
    spark, tmp_path, fake_topic
):
    def send_and_tail(*messages):
        rows = [(partition, f"{user},7,2,pv,5") for partition, user in messages]
        fake_topic.send(create_df(spark, "key int, value string", rows).coalesce(1))
        events = behavior_topic_tail(
            spark, "kafka://broker.example", str(tmp_path / "out")
        )
        return [user for _, user, *_ in sorted(collect_rows(events))]

    assert send_and_tail(*[(0, 1)] * 5) == []
    assert send_and_tail((0, 2), (1, 3), (0, 4)) == [2, 3, 4]
    assert send_and_tail((1, 5)) == [2, 3, 4, 5]


def test_streaming_job_publishes_records_with_stable_ids(spark, tmp_path, fake_topic):
    def publish(behavior):
        job = StreamingJob(spark, str(tmp_path / "out"), UNTIL_CAUGHT_UP)
        source = append_rows(tmp_path, "user_behavior", [(1, 1, 1, 1, behavior, 5)])
        job.publish(
            job.open(source, USER_BEHAVIOR).selectExpr("behavior AS value"), fake_topic
        )
        job.run()
        return {
            line: seq
            for seq, line in collect_rows(fake_topic.read(spark, identified=True))
        }

    first_ids, all_ids = publish("pv"), publish("é")
    assert first_ids["pv"] == all_ids["pv"] != all_ids["é"]
    assert_rows(fake_topic.read(spark), [(0, "pv"), (1, "é")])


def test_kafka_options():
    topic = Source.parse("topic:kafka://one.example:9092,two.example:9092/views").topic
    assert topic.reader_options("latest", messages_per_batch=500) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "views",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }

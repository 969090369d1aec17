"""Sinks keep tables consistent when a write is retried or interrupted."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shoptide.sinks import merged
from shoptide.sinks.changes import ChangeLog
from shoptide.sinks.console import watch
from shoptide.sinks.days import DayRange, overwrite_day_partitions
from shoptide.sinks.merged import MergedTable, upsert_by
from shoptide.sinks.snapshots import SnapshotStore
from shoptide.sinks.tables import append_batch, publish, read_table, overwrite_table
from tests.helpers import assert_rows, create_df

TOTALS_SCHEMA = "part int, key string, total bigint"


def _add(stored, changes):
    return (
        stored.unionByName(changes)
        .groupBy("part", "key")
        .agg(F.sum("total").alias("total"))
    )


def test_overwrite_rejects_directory_not_written_by_a_job(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(1), str(tmp_path / "theirs"))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 3


def test_publishing_twice_keeps_first_write(spark, tmp_path):
    for df in (spark.range(2), spark.range(5)):
        publish(df, str(tmp_path / "table/batch=0"))
    assert_rows(read_table(spark, str(tmp_path / "table"), "id bigint"), [(0,), (1,)])


def test_append_skips_empty_batches_after_first_batch(spark, tmp_path):
    for batch_id, row_count in enumerate([0, 0, 2, 0]):
        append_batch(spark.range(row_count), str(tmp_path / "table"), batch_id)
    assert {path.name for path in (tmp_path / "table").iterdir()} == {
        "batch=0",
        "batch=2",
    }


def test_failed_publish_exposes_no_partial_output(spark, tmp_path):
    failing_df = spark.range(8).filter("id < 7 OR raise_error('made to fail') IS NULL")
    with pytest.raises(Exception, match="made to fail"):
        publish(failing_df, str(tmp_path / "table/batch=0"))
    assert_rows(read_table(spark, str(tmp_path / "table"), "id bigint"), [])


def test_snapshot_store_deletes_only_its_own_old_versions(spark, tmp_path):
    SnapshotStore(spark, str(tmp_path)).save(0, spark.range(1))
    snapshots = SnapshotStore(spark, str(tmp_path))
    for version in (2, 5, 11):
        snapshots.save(version, spark.range(version))
    assert {path.name for path in tmp_path.iterdir()} == {"0", "5", "11"}
    assert snapshots.before(11, spark.range(1).schema).count() == 5


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "part", TOTALS_SCHEMA)
    upsert_fn = upsert_by("part", "key")
    table.merge(
        create_df(spark, TOTALS_SCHEMA, [(1, "a", 1), (2, "a", 2), (2, None, 3)]),
        upsert_fn,
    )
    files_before = sorted((tmp_path / "part=1").iterdir())
    table.merge(create_df(spark, TOTALS_SCHEMA, [(2, None, 30)]), upsert_fn)
    assert_rows(table.read(), [(1, "a", 1), (2, "a", 2), (2, None, 30)])
    assert sorted((tmp_path / "part=1").iterdir()) == files_before


@pytest.mark.parametrize("folder_exists", [True, False])
def test_merge_is_idempotent_per_version(spark, tmp_path, folder_exists):
    table_dir = tmp_path if folder_exists else tmp_path / "new"
    for version in (0, 0, 1, 1):
        table = MergedTable(spark, str(table_dir), "part", TOTALS_SCHEMA)
        table.merge(create_df(spark, TOTALS_SCHEMA, [(1, "a", 5)]), _add, version)
    assert_rows(table.read(), [(1, "a", 10)])


def test_interrupted_merge_is_recovered_on_open(spark, tmp_path, monkeypatch):
    def truncate_partition_and_fail(df, path, partition):
        df.drop(partition).limit(0).write.mode("overwrite").parquet(f"{path}/part=1")
        raise OSError("cut off")

    table = MergedTable(spark, str(tmp_path), "part", TOTALS_SCHEMA)
    table.merge(create_df(spark, TOTALS_SCHEMA, [(1, "a", 5), (1, "b", 1)]), _add)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(merged, "replace_partitions", truncate_partition_and_fail)
        table.merge(create_df(spark, TOTALS_SCHEMA, [(1, "a", 5)]), _add)
    assert_rows(
        MergedTable(spark, str(tmp_path), "part", TOTALS_SCHEMA).read(),
        [(1, "a", 10), (1, "b", 1)],
    )


def test_date_range_overwrite_clears_stale_partitions_only_within_range(
    spark, tmp_path
):
    def create_daily_df(version, *days):
        df = create_df(
            spark, "number int, version int", [(day, version) for day in days]
        )
        return df.selectExpr("make_date(2025, 3, number) AS day", "version")

    overwrite_day_partitions(
        create_daily_df(1, 10, 11, 12, 13), str(tmp_path), DayRange()
    )
    day_range = DayRange(date(2025, 3, 11), date(2025, 3, 12))
    stored_df = overwrite_day_partitions(
        create_daily_df(2, 10, 11), str(tmp_path), day_range
    )
    assert_rows(
        stored_df.selectExpr("day(day)", "version"), [(10, 1), (11, 2), (13, 1)]
    )


def test_compaction_preserves_totals_and_skips_large_old_segment(spark, tmp_path):
    def sum_totals(changes):
        return changes.groupBy("part", "key").agg(F.sum("total").alias("total"))

    base_df = spark.range(50_000).selectExpr(
        "0 AS part", "md5(STRING(id)) AS key", "1L AS total"
    )
    changelog = ChangeLog(spark, str(tmp_path), base_df.schema)
    changelog.append(base_df, 0)
    for version in range(1, 11):
        if version == 3:
            changelog = ChangeLog(spark, str(tmp_path), base_df.schema)
        changelog.compact(sum_totals, before=version)
        changelog.append(create_df(spark, TOTALS_SCHEMA, [(1, "a", version)]), version)
    changelog.append(base_df, 10)
    segment_names = {path.name for path in tmp_path.iterdir()}
    assert segment_names == {"0-0", "1-1", "2-2", "1-8", "9-9", "10-10"}
    assert_rows(
        changelog.read().filter("part = 1").select("total"), [(36,), (9,), (10,)]
    )
    assert changelog.read(before=10).count() == 50_002


def test_watch_prints_every_row(spark, tmp_path, capsys):
    spark.range(2500).write.parquet(str(tmp_path / "table"))
    watch(spark, str(tmp_path / "table"), label="ids", follow=False, page=400)
    output_lines = capsys.readouterr().out.splitlines()
    assert sorted(output_lines) == sorted(
        f'ids> {{"id":{row_id}}}' for row_id in range(2500)
    )

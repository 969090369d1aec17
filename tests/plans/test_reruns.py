"""Tests for rerunning batch jobs on the same input or on incremental input."""

import json
from datetime import date

import pytest

from shoptide.functions.times import DAY, HOUR
from shoptide.plans.ads.jobs import ad_click_cap
from shoptide.plans.ingest import archive as compaction
from shoptide.plans.ingest.archive import behavior_archive_compaction
from shoptide.plans.items.jobs import hot_items_backfill, hot_items_report
from shoptide.plans.orders.jobs import order_status_backfill
from shoptide.plans.sales.current_lines import sub_order_merge
from shoptide.plans.sales.jobs import site_daily_gmv_backfill
from shoptide.plans.traffic.jobs import new_visitors_approx, visitor_rollup_approx
from shoptide.plans.traffic.loads import category_traffic_upsert
from shoptide.session import changed_settings
from shoptide.sinks import merged
from tests.helpers import (
    MIDNIGHT,
    assert_matches_reference_sql,
    assert_rows,
    append_rows,
    numbered,
    get_physical_plan,
    collect_rows,
    rows_written,
    stage_widths,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def test_day_backfill_includes_prior_evening_and_preserves_other_days(
    spark, tmp_path, output
):
    def write_views(item):
        rows = [(1, item, 1, "pv", time) for time in (MIDNIGHT - 1, MIDNIGHT + DAY - 1)]
        return append_rows(tmp_path / str(item), "user_behavior", numbered(rows))

    hot_items_backfill(spark, write_views(1), output, slide=1800)
    day = date(2025, 3, 12)
    df = hot_items_backfill(
        spark, write_views(2), output, slide=1800, first_day=day, last_day=day
    )
    expected = [(0, 2), (1800, 2), (DAY, 1), (DAY + 1800, 1)]
    assert_rows(
        df.select("window_end", "item_id"),
        [(MIDNIGHT + end, item) for end, item in expected],
    )


def test_recomputing_one_sales_day_leaves_no_duplicates(spark, awkward_dir, output):
    source = f"{awkward_dir}/sub_order.parquet"
    day = date(2025, 3, 12)
    site_daily_gmv_backfill(spark, source, output)
    gmv_df = site_daily_gmv_backfill(spark, source, output, first_day=day, last_day=day)
    assert_matches_reference_sql(gmv_df, "site_daily_gmv_backfill", awkward_dir)
    valid_count = sum(row.sub_order_count for row in gmv_df.collect())
    quarantined_count = spark.read.parquet(f"{output}/quarantine/sub_order").count()
    assert valid_count + quarantined_count == spark.read.parquet(source).count()


def test_late_event_does_not_change_previous_day_visitor_counts(
    spark, tmp_path, output
):
    def write(name, *visits):
        rows = [(user, 1, 1, "pv", MIDNIGHT + day * DAY) for user, day in visits]
        return append_rows(tmp_path / name, "user_behavior", numbered(rows))

    yesterday = date(2025, 3, 12)
    today = date(2025, 3, 13)
    inputs = {
        yesterday: write("old", (1, 0), (2, 0)),
        today: write("new", (3, 0), (3, 1), (4, 1)),
    }
    for day, source in inputs.items():
        rollup = visitor_rollup_approx(spark, source, output, first_day=day)
        new_visitors = new_visitors_approx(spark, source, output, first_day=day)
    assert_rows(
        rollup.filter("level = 'total'").select("day", "uv"),
        [(yesterday, 2), (today, 2)],
    )
    assert_rows(new_visitors, [(yesterday, 2, 2), (today, 2, 1)])


def test_status_change_keeps_one_row_per_order(spark, tmp_path, output):
    order_status_backfill(
        spark, append_rows(tmp_path, "order_event", [(1, 7, "create", "", 0)]), output
    )
    source = append_rows(tmp_path, "order_event", [(2, 7, "pay", "t", 950)])
    assert_rows(
        order_status_backfill(spark, source, output), [(7, 0, 950, 950, "paid_late")]
    )


def test_schema_mismatch_fails_before_table_is_overwritten(spark, awkward_dir, output):
    orders = order_status_backfill(spark, f"{awkward_dir}/order_event.parquet", output)
    with pytest.raises(ValueError, match="no column order_id, event_type"):
        order_status_backfill(spark, f"{awkward_dir}/receipt.parquet", output)
    assert_matches_reference_sql(orders, "order_status_backfill", awkward_dir)


def test_text_reports_are_sorted_and_not_duplicated_on_rerun(
    spark, awkward_dir, tmp_path, output
):
    for _ in range(2):
        reports = hot_items_report(
            spark, f"{awkward_dir}/user_behavior.parquet", output
        )
    text = "".join(
        part.read_text("utf-8") for part in sorted(tmp_path.glob("out/text/part-*"))
    )
    assert text == "".join(f"{report}\n" for _, report in sorted(collect_rows(reports)))


def test_ad_click_cap_is_idempotent(spark, awkward_dir, tmp_path, output):
    ad_click_cap(spark, f"{awkward_dir}/ad_click.parquet", output)
    rerun_df = ad_click_cap(spark, f"{output}/kept_clicks", str(tmp_path / "again"))
    assert_matches_reference_sql(rerun_df, "ad_click_cap", awkward_dir)


def test_sub_order_merge_is_idempotent(spark, awkward_dir, output):
    inputs = (
        f"{awkward_dir}/sub_order.parquet",
        f"{awkward_dir}/sub_order_message.parquet",
    )
    sub_order_merge(spark, *inputs, output)
    rerun_df = sub_order_merge(spark, *inputs, output)
    assert_matches_reference_sql(rerun_df, "sub_order_merge", awkward_dir)


def test_upsert_rewrites_only_affected_hours_and_skips_loaded_rows(
    spark, tmp_path, output
):
    def upsert(name, rows):
        return category_traffic_upsert(
            spark, append_rows(tmp_path / name, "user_behavior", rows), output
        )

    def list_files(pattern):
        return sorted((tmp_path / "out").glob(pattern))

    initial_rows = [
        (1, 5, 1, None, "pv", 0),
        (2, 5, 1, 9, "pv", HOUR),
        (3, None, 1, 8, "pv", HOUR),
    ]
    late_rows = [(4, 5, 1, None, "pv", 1), (5, 6, 1, None, "pv", 2)]
    expected = [(HOUR, None, 3, 2), (2 * HOUR, 9, 1, 1), (2 * HOUR, 8, 1, 0)]
    upsert("first", initial_rows)
    second_hour_files = list_files("traffic/end_s=7200/*")
    assert_rows(upsert("overlapping", initial_rows[1:] + late_rows), expected)
    assert second_hour_files and list_files("traffic/end_s=7200/*") == second_hour_files

    all_files = list_files("**/*")
    assert_rows(upsert("repeated", initial_rows + late_rows), expected)
    assert list_files("**/*") == all_files


def test_text_file_is_counted_once_across_file_and_directory_loads(
    spark, tmp_path, output
):
    (tmp_path / "lines").mkdir()
    for name, users in (("b.csv", (1, 2, 3)), ("a.csv", (4, 5, 6))):
        (tmp_path / "lines" / name).write_text(
            "".join(f"{user},1,9,pv,0\n" for user in users)
        )
        traffic = category_traffic_upsert(
            spark, f"text:{tmp_path}/lines/{name}", output
        )
    assert_rows(traffic, [(HOUR, 9, 6, 6)])
    (tmp_path / "lines/c.csv").write_text("1,1,9,pv,0\n" * 2)
    assert_rows(
        category_traffic_upsert(spark, f"text:{tmp_path}/lines", output),
        [(HOUR, 9, 8, 6)],
    )


def test_merge_writes_only_upserted_rows(spark, tmp_path, output):
    def merge(name, ids):
        sale = {"orderId": 1, "siteId": 1, "price": 9, "quantity": 1, "timestamp": 5}
        payloads = numbered(
            [(json.dumps(sale | {"subOrderId": line_id}),) for line_id in ids]
        )
        messages_path = append_rows(tmp_path / name, "sub_order_message", payloads)
        return sub_order_merge(spark, base_path, messages_path, output)

    base_rows = [
        (n, 1, 1, n, 5, None, 1, None, 1, 1, 10, 1, 1, 0, 0) for n in range(5000)
    ]
    base_path = append_rows(tmp_path, "sub_order", base_rows)
    merge("first", [0])
    with rows_written(output) as write_counts:
        merged_df = merge("second", range(4950, 5050))
    assert write_counts.total() == 100
    expected = [("kept", 4949), ("updated", 51), ("inserted", 50)]
    assert_rows(merged_df.groupBy("action").count(), expected)


def test_compaction_handles_out_of_order_loads_and_publish_failure(
    spark, tmp_path, monkeypatch
):
    def compact(name, *rows):
        events = [(seq, None, 1, 1, "pv", time) for seq, time in rows]
        source = append_rows(tmp_path / name, "user_behavior", events)
        archive = behavior_archive_compaction(spark, source, str(tmp_path / "out"))
        return archive.select("seq", "ts", "copy_count")

    def fail_publish(*args):
        raise OSError("cut off")

    compact("first", (5, 0), (6, 0), (7, DAY), (8, None))
    second_day_files = sorted(tmp_path.glob("out/archive/day=1970-01-02/*"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(merged, "publish", fail_publish)
        compact("lost", (2, 0), (3, 9))
    for name in ("again", "once more"):
        archive = compact(name, (2, 0), (3, 9), (6, 0), (8, None))
        assert_rows(archive, [(2, 0, 3), (3, 9, 1), (7, DAY, 1)])
    assert sorted(tmp_path.glob("out/archive/day=1970-01-02/*")) == second_day_files
    assert len(list(tmp_path.glob("out/archive/day=1970-01-01/*.parquet"))) == 1
    assert (
        spark.read.parquet(str(tmp_path / "out/quarantine/user_behavior")).count() == 1
    )


def test_small_load_into_large_partition_is_compacted_in_parallel(spark, tmp_path):
    def compact(name, events):
        source = append_rows(tmp_path / name, "user_behavior", events)
        return behavior_archive_compaction(spark, source, str(tmp_path / "out"))

    compact("large", [(n, n, 1, 1, "pv", n) for n in range(300)])
    with changed_settings(spark, {"spark.shoptide.taskRows": "10"}), stage_widths(
        spark
    ) as task_counts:
        archive = compact("small", [(300, 0, 1, 1, "pv", 0)])
    assert max(task_counts) >= 30
    assert_rows(
        archive.select("seq", "copy_count"), [(0, 2), *((n, 1) for n in range(1, 300))]
    )
    assert len(list(tmp_path.glob("out/archive/day=1970-01-01/*.parquet"))) == 1


def test_compaction_scans_archive_once(spark, tmp_path, output, monkeypatch):
    def with_plan_capture(write_fn):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return write_fn(df, *args)

        return wrapper

    def compact(*seqs):
        events = [(seq, 1, 1, 1, "pv", 0) for seq in seqs]
        source = append_rows(tmp_path / str(seqs[0]), "user_behavior", events)
        return behavior_archive_compaction(spark, source, output).select(
            "seq", "copy_count"
        )

    plans = []
    compact(2, 3)
    for name in ("materialize", "append_batch"):
        monkeypatch.setattr(
            compaction, name, with_plan_capture(getattr(compaction, name))
        )
    monkeypatch.setattr(merged, "publish", with_plan_capture(merged.publish))
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert_rows(compact(1, 4), [(1, 4)])
    assert "".join(plans).count("archive/day=") == 1


def test_compaction_handles_duplicates_nulls_and_empty_input(spark, tmp_path, output):
    def compact(name, *rows):
        events = [(seq, None, None, None, None, time) for seq, time in rows]
        source = append_rows(tmp_path / name, "user_behavior", events * 2)
        return behavior_archive_compaction(spark, source, output).select(
            "seq", "ts", "copy_count"
        )

    assert_rows(compact("empty"), [])
    compact("first", (5, 0), (6, 0), (7, -1), (8, -1))
    files_before = sorted(tmp_path.glob("out/archive/day=1969-12-31/*"))
    archive = compact("second", (2, 0), (5, 0), (8, -1), (None, 9), (9, None))
    assert_rows(archive, [(2, 0, 3), (7, -1, 2), (None, 9, 1)])
    assert_rows(
        spark.read.parquet(f"{output}/copies").select("seq"), [(5,), (6,), (8,)]
    )
    assert (
        files_before
        and sorted(tmp_path.glob("out/archive/day=1969-12-31/*")) == files_before
    )


def test_duplicate_only_load_is_counted_after_publish_failure(
    spark, tmp_path, output, monkeypatch
):
    def compact(name, seq):
        source = append_rows(
            tmp_path / name, "user_behavior", [(seq, 1, 1, 1, "pv", 0)]
        )
        return behavior_archive_compaction(spark, source, output).select(
            "seq", "copy_count"
        )

    def fail_publish(*args):
        raise OSError("cut off")

    compact("first", 5)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(merged, "publish", fail_publish)
        compact("lost", 6)
    assert_rows(compact("again", 6), [(5, 2)])

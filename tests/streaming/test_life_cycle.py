"""Tests for the streaming job lifecycle: output timing, late and invalid rows, crash recovery."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from shoptide.functions.times import DAY, HOUR
from shoptide.plans.ads.jobs import ad_clicks_by_province
from shoptide.plans.items.jobs import hot_items
from shoptide.plans.traffic.jobs import page_views
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.streaming.job import StreamingJob, send_heartbeat
from shoptide.streaming.micro_batch import BatchHandler
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, UNTIL_CLOSED, Pace
from shoptide.streaming.stateful import buffer_until_watermark
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    MIDNIGHT,
    assert_matches_reference_sql,
    assert_rows,
    append_rows,
    numbered,
    get_physical_plan,
)
from tests.streaming.test_resume import LIVE_JOBS


def _deliver_page_views(base_dir, *offsets) -> str:
    times = [None if offset is None else MIDNIGHT + offset for offset in offsets]
    return append_rows(
        base_dir, "user_behavior", numbered([(1, 1, 1, "pv", ts) for ts in times])
    )


def test_window_emits_after_watermark_delay_and_late_rows_are_stored(
    spark, tmp_path, caplog
):
    def run(*offsets):
        return page_views(
            spark,
            _deliver_page_views(tmp_path, *offsets),
            str(tmp_path / "out"),
            delay=10,
        )

    assert_rows(run(0, HOUR + 9), [])
    assert_rows(run(HOUR - 1, HOUR + 10), [(MIDNIGHT + HOUR, 2)])
    assert not (tmp_path / "out/late").exists()
    assert_rows(run(HOUR - 1, HOUR), [(MIDNIGHT + HOUR, 2)])
    late = spark.read.parquet(str(tmp_path / "out/late/user_behavior"))
    assert_rows(
        late.select("epoch_s", "newest_s"),
        [(MIDNIGHT + HOUR - 1, MIDNIGHT + HOUR + 10)],
    )
    assert "later than its delay" not in caplog.text

    # A longer watermark delay cannot reopen a closed window; the late event it admits is logged.
    page_views(spark, _deliver_page_views(tmp_path, 5), str(tmp_path / "out"), delay=60)
    assert "later than its delay" in caplog.text


def test_quarantines_clock_skew_but_accepts_long_backlogs_and_idle_gaps(
    spark, tmp_path
):
    def run_and_count(*offsets, pace=UNTIL_CAUGHT_UP):
        counts = page_views(
            spark,
            _deliver_page_views(tmp_path, *offsets),
            str(tmp_path / "out"),
            pace=pace,
        )
        return sum(row.pv for row in counts.collect())

    assert run_and_count(*range(0, 61 * DAY, DAY)) == 60
    assert run_and_count(365 * DAY) == 60
    assert run_and_count(60 * DAY + 1, 60 * DAY + 2, 400 * DAY) == 60
    assert run_and_count(*[100 * DAY] * 10, pace=UNTIL_CLOSED) == 73
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine/user_behavior"))
    expected = [(MIDNIGHT + days * DAY, "future_time") for days in (365, 400)]
    assert_rows(quarantine.select("epoch_s", "reason"), expected)


def test_batch_skips_writes_when_no_window_closes(spark, tmp_path):
    def run_and_count_writes(*offsets):
        hot_items(
            spark,
            _deliver_page_views(tmp_path, *offsets),
            str(tmp_path / "out"),
            size=600,
            delay=0,
        )
        patterns = "out/rankings/batch=*", "out/_state/rankings/carried/log/*"
        return [len(list(tmp_path.glob(pattern))) for pattern in patterns]

    assert run_and_count_writes(0, 300) == [1, 1]
    assert run_and_count_writes(599) == [1, 1]
    assert run_and_count_writes(9000) == [2, 2]


def test_heartbeat_closes_windows_of_idle_source(spark, tmp_path):
    source = _deliver_page_views(tmp_path, 0, 1)
    output = str(tmp_path / "out")
    assert_rows(page_views(spark, source, output), [])
    send_heartbeat(spark, output, epoch_s=MIDNIGHT + 3 * HOUR)
    assert_rows(page_views(spark, source, output), [(MIDNIGHT + HOUR, 2)])


def test_invalid_rows_are_quarantined_and_do_not_advance_watermark(spark, tmp_path):
    source = _deliver_page_views(tmp_path, 0, None, 500 * 365 * DAY)
    assert_rows(
        page_views(spark, source, str(tmp_path / "out"), pace=Pace(most_ahead=DAY)), []
    )
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine/user_behavior"))
    assert_rows(
        quarantine.select("seq", "reason"), [(2, "missing_epoch_s"), (3, "future_time")]
    )


def test_rate_limited_input_is_drained_before_closing(spark, tmp_path):
    for _ in range(3):
        source = _deliver_page_views(tmp_path, 0, 1)
    result = page_views(
        spark, source, str(tmp_path / "out"), pace=Pace("closed", files_per_batch=1)
    )
    assert_rows(result, [(MIDNIGHT + HOUR, 6)])


def test_running_job_picks_up_new_files_until_stopped(spark, tmp_path):
    source = _deliver_page_views(tmp_path, 0)
    output = tmp_path / "out"
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            page_views, spark, source, str(output), pace=Pace("stopped")
        )
        try:
            spark.read.parquet(
                _deliver_page_views(tmp_path / "later", 1, 2 * HOUR)
            ).write.parquet(source, "append")
            deadline = time.monotonic() + 90
            while time.monotonic() < deadline and not future.done():
                commit_files = list(output.glob("page_views/_spark_metadata/[0-9]*"))
                if (
                    commit_files
                    and spark.read.parquet(str(output / "page_views")).count()
                ):
                    break
                time.sleep(0.3)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_rows(future.result(), [(MIDNIGHT + HOUR, 2)])


def test_all_job_stages_stream_concurrently(spark, tmp_path):
    def append_click(offset):
        return append_rows(
            tmp_path, "ad_click", [(offset, 1, 1, "north", "town", MIDNIGHT + offset)]
        )

    # Files are processed in modification time order, so their mtimes must differ.
    os.utime(f"{append_click(0)}/0.parquet", (time.time() - 60,) * 2)
    source = append_click(2 * HOUR)
    output = tmp_path / "out"
    with ThreadPoolExecutor(1) as pool:
        job_kwargs = {"slide": HOUR, "pace": Pace("stopped", files_per_batch=1)}
        future = pool.submit(
            ad_clicks_by_province, spark, source, str(output), **job_kwargs
        )
        try:
            deadline = time.monotonic() + 90
            while time.monotonic() < deadline and not future.done():
                is_idle = not any(
                    query.status["isTriggerActive"] for query in spark.streams.active
                )
                if is_idle and any(output.glob("counts/batch=*")):
                    break
                time.sleep(0.3)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_rows(future.result(), [(MIDNIGHT + HOUR, "north", 1)])


def test_restart_can_change_watermark_delay_but_not_window_size(spark, tmp_path):
    source = _deliver_page_views(tmp_path, 0)
    output = str(tmp_path / "out")
    page_views(spark, source, output)
    with pytest.raises(ValueError, match="was started with"):
        page_views(spark, source, output, size=60)
    assert_rows(
        page_views(spark, source, output, delay=60, pace=UNTIL_CLOSED),
        [(MIDNIGHT + HOUR, 1)],
    )


def test_batch_handler_after_stateful_operator_uses_aqe(spark, tmp_path):
    def capture_plan(batch):
        plans.append(get_physical_plan(batch.rows.groupBy("user_id").count()))

    job = StreamingJob(spark, str(tmp_path / "out"), UNTIL_CLOSED)
    plans = []
    events = job.watermarked(
        job.read(_deliver_page_views(tmp_path, 0), USER_BEHAVIOR), delay=0
    )
    job.for_each_batch("plans", buffer_until_watermark(events), capture_plan)
    job.run()
    assert plans and all("AdaptiveSparkPlan" in plan for plan in plans)


def test_closed_job_restores_session_and_cannot_restart(spark, tmp_path):
    original_conf = spark.conf.getAll
    page_views(
        spark,
        _deliver_page_views(tmp_path, 0),
        str(tmp_path / "out"),
        pace=UNTIL_CLOSED,
    )
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []
    with pytest.raises(ValueError, match="was closed"):
        page_views(spark, _deliver_page_views(tmp_path, 1), str(tmp_path / "out"))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("hot_items", "user_behavior"),
        ("ad_blacklist", "ad_click"),
        ("order_timeout_pattern", "order_event"),
        ("order_pay_status", "order_event"),
        ("site_daily_gmv", "sub_order_message"),
        ("top_merchandise", "sub_order"),
        ("unique_visitors_bitmap", "user_behavior"),
    ],
)
def test_crash_between_write_and_commit_produces_no_duplicates(
    spark, tmp_path, monkeypatch, name, table
):
    def crash_after_first_attempt(handler, batch_df, batch_id):
        original_handle(handler, batch_df, batch_id)
        if batch_id not in attempted_batch_ids:
            attempted_batch_ids.add(batch_id)
            raise OSError("made to crash")

    def run_with_retries(source, run_options):
        while True:
            try:
                return LIVE_JOBS[name](
                    spark, source, str(tmp_path / "out"), pace=run_options
                )
            except StreamingQueryException as error:
                assert "made to crash" in str(error)
                assert spark.streams.active == []

    original_handle = BatchHandler.handle
    attempted_batch_ids = set()
    monkeypatch.setattr(BatchHandler, "handle", crash_after_first_attempt)
    events = generate_edge_case_tables(seed=3, stragglers=False)[table]
    run_with_retries(append_rows(tmp_path, table, events[:250]), UNTIL_CAUGHT_UP)
    result = run_with_retries(append_rows(tmp_path, table, events[250:]), UNTIL_CLOSED)
    assert len(attempted_batch_ids) >= 2
    assert_matches_reference_sql(result, name, str(tmp_path))


def test_run_options_rejects_unknown_mode():
    with pytest.raises(ValueError, match="not one of"):
        Pace("forever")

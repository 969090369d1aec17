"""Check the output tables of streaming jobs after each run. Raw input lines are synthetic."""

import json
import time

import pytest

from shoptide import files
from shoptide.functions.times import DAY, HOUR
from shoptide.plans.ads import jobs as ads
from shoptide.plans.browsing import jobs as browsing
from shoptide.plans.ingest import jobs as ingest
from shoptide.plans.logins import jobs as logins
from shoptide.plans.orders import jobs as orders
from shoptide.plans.payments import jobs as payments
from shoptide.plans.sales import jobs as sales
from shoptide.plans.urls import jobs as urls
from shoptide.session import changed_settings, get_shuffle_partitions
from shoptide.sinks.tables import read_table
from shoptide.streaming.job import StreamingJob, send_heartbeat
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, UNTIL_CLOSED
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    MIDNIGHT,
    assert_matches_reference_sql,
    assert_rows,
    append_rows,
    numbered,
    fetch_sql_rows,
)

ORDER_STATUS_SCHEMA = "order_id bigint, status string"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def test_timeout_is_emitted_on_watermark_and_updated_by_late_payment(
    spark, tmp_path, output
):
    def run(*events):
        return orders.order_pay_status(
            spark, append_rows(tmp_path, "order_event", events), output, delay=0
        )

    assert_rows(
        run((1, 7, "create", "", 100), (2, 8, "create", "", 1000)).select("status"),
        [("timeout",)],
    )
    run((3, 7, "pay", "t", 1001), (4, 8, "pay", "u", 1001), (5, 8, "pay", "u", 1002))
    status_df = run((6, 7, "pay", "t", 1003), (7, 9, "create", "", 1004))
    assert_rows(status_df.select("order_id", "status"), [(7, "paid_late"), (8, "paid")])
    assert_rows(read_table(spark, f"{output}/paid", ORDER_STATUS_SCHEMA), [(8, "paid")])
    assert_rows(
        read_table(spark, f"{output}/exceptions", ORDER_STATUS_SCHEMA),
        [(7, "paid_late")],
    )


@pytest.mark.parametrize("job", [orders.order_pay_status, orders.order_timeout_warning])
def test_order_has_one_correct_status_despite_long_gaps_between_events(
    spark, tmp_path, output, job
):
    def run(hour, *events):
        rows = [(0, order, event_type, "t", time) for order, event_type, time in events]
        send_heartbeat(spark, output, epoch_s=hour * HOUR + 1000)
        status_df = job(spark, append_rows(tmp_path, "order_event", rows), output)
        return status_df.select("order_id", "status")

    first_df = run(
        0, (7, "create", 0), (7, "pay", 10), (8, "create", 0), (9, "create", 0)
    )
    assert_rows(first_df, [(7, "paid"), (8, "timeout"), (9, "timeout")])
    second_df = run(
        10, (7, "create", 10 * HOUR), (8, "pay", 20), (9, "create", 10 * HOUR)
    )
    assert_rows(second_df, [(7, "paid"), (8, "paid"), (9, "timeout")])
    assert_rows(
        run(30, (7, "pay", 30 * HOUR)), [(7, "paid"), (8, "paid"), (9, "timeout")]
    )


def test_order_state_is_updated_once_per_micro_batch(
    spark, tmp_path, output, monkeypatch
):
    def record_state_store_counts(job, query):
        for progress in query.recentProgress:
            for operator in progress.stateOperators:
                state_store_counts[progress.batchId] = operator.numStateStoreInstances

    def run(pace, *events):
        rows = [
            (0, order, event_type, None, time) for order, event_type, time in events
        ]
        source = append_rows(tmp_path, "order_event", rows * 2)
        status_df = orders.order_pay_status(spark, source, output, pace=pace)
        return status_df.select("order_id", "status")

    state_store_counts = {}
    monkeypatch.setattr(
        StreamingJob, "_warn_about_late_events", record_state_store_counts
    )
    invalid = (None, "pay", 0), (5, None, 0), (6, "create", None)
    first_df = run(
        UNTIL_CAUGHT_UP,
        (1, "create", 0),
        (2, "create", 2000),
        (3, "pay", 2000),
        *invalid,
    )
    assert_rows(first_df, [(1, "timeout")])
    final_df = run(
        UNTIL_CLOSED,
        (1, "pay", 900),
        (2, "pay", 2001),
        (3, "pay", 2000),
        (4, "create", 0),
    )
    assert_rows(
        final_df, [(1, "paid_late"), (2, "paid"), (3, "missing_create"), (4, "timeout")]
    )
    assert set(state_store_counts.values()) == {get_shuffle_partitions(spark)}


def test_timeout_warning_emits_no_status_until_deadline_passes(spark, tmp_path, output):
    def run(*events):
        orders.order_timeout_warning(
            spark, append_rows(tmp_path, "order_event", events), output, delay=0
        )
        return read_table(spark, f"{output}/verdicts", ORDER_STATUS_SCHEMA)

    assert_rows(
        run(
            (1, 7, "create", "", 100),
            (2, 7, "pay", "t", 101),
            (3, 8, "create", "", 1000),
        ),
        [],
    )
    assert_rows(run((4, 9, "create", "", 1001)), [(7, "paid")])


def test_payment_is_matched_when_receipt_feed_lags(spark, tmp_path, output):
    def read_tx_ids(table):
        return read_table(spark, f"{output}/{table}", "tx_id string")

    payment_rows = [(1, 7, "pay", "a", 100), (2, 8, "pay", "b", 5000)]
    events_path = append_rows(tmp_path, "order_event", payment_rows)
    receipts_path = append_rows(tmp_path, "receipt", [(1, "z", "card", 90)])
    assert_rows(payments.tx_reconcile(spark, events_path, receipts_path, output), [])
    append_rows(tmp_path, "receipt", [(2, "a", "card", 103)])
    payments.tx_reconcile(spark, events_path, receipts_path, output, pace=UNTIL_CLOSED)
    assert_rows(read_tx_ids("matches"), [("a",)])
    assert_rows(read_tx_ids("unmatched_payments"), [("b",)])
    assert_rows(read_tx_ids("unmatched_receipts"), [("z",)])


def test_province_job_also_writes_blacklist(spark, awkward_dir, output):
    ads.ad_clicks_by_province(
        spark, f"{awkward_dir}/ad_click.parquet", output, slide=HOUR
    )
    warnings_df = read_table(spark, f"{output}/warnings", ads.WARNINGS_SCHEMA)
    assert_matches_reference_sql(warnings_df, "ad_blacklist", awkward_dir)


def test_province_job_warns_on_late_click_from_previous_day(spark, tmp_path, output):
    def make_click(seq, user, offset):
        return seq, user, 1, "north", "town", MIDNIGHT + offset

    clicks_at_limit = [make_click(seq, 1, -2) for seq in range(3)]
    for clicks in ([*clicks_at_limit, make_click(3, 2, 11)], [make_click(4, 1, -1)]):
        source = append_rows(tmp_path, "ad_click", clicks)
        ads.ad_clicks_by_province(spark, source, output, max_clicks=3)
    warnings_df = read_table(spark, f"{output}/warnings", ads.WARNINGS_SCHEMA)
    assert_rows(warnings_df, [(1, 1, MIDNIGHT - 1, "Click over 3 times today.")])


def test_late_request_is_counted_in_all_open_windows(spark, tmp_path, output):
    def run(mm_ss, url, pace):
        line = f"192.0.2.1 - - 12/03/2025:00:{mm_ss} +0000 GET {url}"
        return urls.hot_urls(
            spark, append_rows(tmp_path, "access_log", [(0, line)]), output, pace=pace
        )

    run("01:10", "/new", UNTIL_CAUGHT_UP)
    late_df = run("00:00", "/late", UNTIL_CLOSED).filter("url = '/late'")
    assert_rows(
        late_df.select("window_end"), [(MIDNIGHT + end,) for end in range(10, 605, 5)]
    )


def test_consecutive_login_failures_are_detected_after_long_downtime(
    spark, tmp_path, output
):
    for seq, (user, time) in enumerate([(1, 0), (2, 3 * DAY), (3, 4 * DAY), (1, 1)]):
        source = append_rows(tmp_path, "login_event", [(seq, user, "", "fail", time)])
        alerts_df = logins.login_fail_consecutive(spark, source, output)
    assert_rows(alerts_df.drop("msg"), [(1, 0, 1)])


def test_sessions_around_and_before_unix_epoch_are_not_merged(spark, tmp_path, output):
    times = [-28_800, -3000, 0, 1801]
    source = append_rows(
        tmp_path, "user_behavior", [(0, 1, 1, 1, "pv", time) for time in times]
    )
    sessions_df = browsing.visitor_sessions(spark, source, output, pace=UNTIL_CLOSED)
    assert_rows(sessions_df.select("first_ts"), [(time,) for time in times])


def test_session_state_partitions_scale_with_backlog_size(spark, tmp_path, output):
    events = [
        (user, 1, 1, "pv", time) for user in range(50) for time in (0, 1800, 3601)
    ]
    source = append_rows(tmp_path, "user_behavior", numbered(events))
    input_bytes = (tmp_path / "user_behavior.parquet/0.parquet").stat().st_size
    with changed_settings(spark, {"spark.shoptide.taskBytes": str(input_bytes // 12)}):
        sessions_df = browsing.visitor_sessions(
            spark, f"{source}/*.parquet", output, pace=UNTIL_CLOSED
        )
    assert (
        len(
            files.list_numeric_suffixes(
                spark, f"{output}/_state/sessions/checkpoint/state/0"
            )
        )
        >= 12
    )
    expected = (0, 1800, 2, 2, 0), (3601, 3601, 1, 1, 0)
    assert_rows(
        sessions_df, [(user, *session) for user in range(50) for session in expected]
    )


def test_late_request_updates_only_non_finalized_windows(spark, tmp_path, output):
    def run(*requests):
        lines = [
            (0, f"192.0.2.1 - - 12/03/2025:00:{mm_ss} +0000 GET {url}")
            for mm_ss, url in requests
        ]
        return urls.hot_urls_revised(
            spark, append_rows(tmp_path, "access_log", lines), output, size=10
        )

    def make_rankings(*rows):
        return [(MIDNIGHT + end, *rest) for end, *rest in rows]

    unchanged = make_rankings((5, 1, "/a", 1), (70, 1, "/z", 1), (75, 1, "/z", 1))
    assert_rows(
        run(("00:01", "/a"), ("01:06", "/z")),
        unchanged + make_rankings((10, 1, "/a", 1)),
    )
    revised = make_rankings((10, 1, "/b", 3), (10, 2, "/a", 2))
    assert_rows(run(("00:02", "/a"), *[("00:02", "/b")] * 3), unchanged + revised)


def test_product_return_removes_product_from_top_n(spark, tmp_path, output):
    def run(*item_quantities):
        lines = [
            (0, 1, 1, 1, 5, None, 1, None, 1, item, 10, quantity, 1, 0, 0)
            for item, quantity in item_quantities
        ]
        top_df = sales.top_merchandise(
            spark, append_rows(tmp_path, "sub_order", lines), output, top=1
        )
        return top_df.select("merchandise_id", "quantity_sum")

    assert_rows(run((1, 5), (2, 3)), [(1, 5)])
    assert_rows(run((1, -4)), [(2, 3)])


def test_wall_clock_gmv_deduplicates_messages_and_uses_processing_date(
    spark, tmp_path, output
):
    def run(*seqs):
        payload = json.dumps(
            {"orderId": 1, "siteId": 2, "price": 3, "quantity": 4, "timestamp": 5}
        )
        source = append_rows(
            tmp_path, "sub_order_message", [(seq, payload) for seq in seqs]
        )
        return sales.site_gmv_wall_clock(spark, source, output, utc_offset=offset)

    # Use a UTC offset where it is currently noon, so the date cannot roll over during the test.
    day_start = int(time.time()) - 12 * HOUR
    offset = -day_start % DAY
    run(1, 1, 2)
    assert_rows(run(2, 3), [(day_start, 2, None, 1, 3, 12, 36)])


def test_mixed_feeds_are_ingested_exactly_once_across_restart(spark, tmp_path, output):
    lines = generate_edge_case_tables(seed=4, stragglers=True)["feed_line"]
    for batch in (lines[:123], lines[123:]):
        ingested_df = ingest.ingest_feeds(
            spark, append_rows(tmp_path, "feed_line", batch), output
        )
    assert_rows(
        ingested_df,
        fetch_sql_rows(
            str(tmp_path), "SELECT seq, feed, outcome FROM ({{decoded_lines}})"
        ),
    )
    receipts_df = read_table(
        spark,
        f"{output}/receipt",
        "seq bigint, tx_id string, pay_channel string, ts timestamp",
    )
    assert_matches_reference_sql(receipts_df, "ingest_receipt", str(tmp_path))


def test_streaming_ingest_deduplicates_replayed_messages(spark, tmp_path, output):
    messages = generate_edge_case_tables(seed=4, stragglers=True)["sub_order_message"]
    for batch in (messages[:300], messages[200:]):
        source = append_rows(tmp_path, "sub_order_message", batch)
        ingested_df = ingest.ingest(
            spark, source, output, feed="sub_order", pace=UNTIL_CAUGHT_UP
        )
    assert_matches_reference_sql(ingested_df, "ingest_sub_order", str(tmp_path))
    rejected_df = spark.read.parquet(f"{output}/quarantine/sub_order")
    assert ingested_df.count() + rejected_df.count() == len(set(messages))

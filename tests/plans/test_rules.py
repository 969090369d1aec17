"""Boundary tests for the business rules, using hand-written rows."""

from shoptide.functions.times import HOUR
from shoptide.plans.ads import analysis as ads
from shoptide.plans.browsing import analysis as browsing
from shoptide.plans.items import analysis as items
from shoptide.plans.logins import analysis as logins
from shoptide.plans.orders import analysis as orders
from shoptide.plans.payments import analysis as payments
from shoptide.plans.sales import analysis as sales
from shoptide.session import changed_settings
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.inputs import load
from tests.helpers import MIDNIGHT, assert_rows, create_df, numbered, get_physical_plan


def test_tie_for_last_rank_is_broken_by_lowest_item_id(spark):
    views = [(1, item, 1, "pv", 10) for item in (9, 9, 5, 4, 3)] + [(1, 5, 1, "PV", 10)]
    ranking = items.hot_items(
        create_df(spark, "user_behavior", numbered(views)), slide=HOUR
    )
    lines = [
        "No1: 商品ID=9 浏览量=2",
        "No2: 商品ID=3 浏览量=1",
        "No3: 商品ID=4 浏览量=1",
    ]
    report = "\n".join(["时间：1970-01-01 01:00:00.0", *lines, "=" * 34])
    assert_rows(items.format_item_report(ranking), [(HOUR, report)])


def test_hot_items_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            items.hot_items(load(spark, awkward_dir, USER_BEHAVIOR))
        )
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan


def test_session_continues_after_gap_of_exactly_30_minutes(spark):
    events = [
        (1, 1, 1, kind, time) for kind, time in (("pv", 0), (None, 1800), ("buy", 3601))
    ]
    sessions = browsing.visitor_sessions(
        create_df(spark, "user_behavior", numbered(events))
    )
    assert_rows(sessions, [(1, 0, 1800, 2, 1, 0), (1, 3601, 3601, 1, 0, 1)])


def test_click_cap_allows_exactly_100_clicks_per_user_ad_and_utc_day(spark):
    def make_clicks(user, ad, count, start):
        return [(user, ad, f"p{user}", None, start + offset) for offset in range(count)]

    clicks = (
        make_clicks(1, 1, 100, MIDNIGHT)
        + make_clicks(1, 2, 101, MIDNIGHT)
        + make_clicks(2, 1, 102, MIDNIGHT)
    )
    events = create_df(
        spark,
        "ad_click",
        numbered(reversed(clicks + make_clicks(3, 1, 200, MIDNIGHT - 100))),
    )
    warning = (MIDNIGHT + 100, "Click over 100 times today.")
    assert_rows(ads.ad_blacklist(events), [(1, 2, *warning), (2, 1, *warning)])
    province_totals = ads.ad_clicks_by_province(events).groupBy("province").sum("cnt")
    assert_rows(
        province_totals, [("p1", 720 * 200), ("p2", 720 * 100), ("p3", 720 * 200)]
    )


def test_consecutive_pattern_and_burst_login_rules_differ_on_edge_cases(spark):
    histories = {
        1: [("fail", 10), ("fail", 10), ("fail", 11), ("fail", 13)],
        2: [("fail", 10), ("fail", 12)],
        3: [("fail", 50), ("fail", 10)],
        4: [("fail", 10), ("success", 12), ("fail", 11)],
        5: [("fail", 10), (None, 10), ("fail", 10)],
    }
    rows = [
        (user, None, *attempt)
        for user, history in histories.items()
        for attempt in history
    ]
    alerts = logins.login_alerts(create_df(spark, "login_event", numbered(rows))).drop(
        "first_seq"
    )
    shared_alerts = [(1, 10, 10, 2), (1, 10, 11, 2)]
    expected = {
        "consecutive": [*shared_alerts, (3, 50, 10, 2)],
        "pattern": [*shared_alerts, (4, 10, 11, 2)],
        "burst": [(1, 10, 11, 3), (2, 10, 12, 2)],
    }
    assert_rows(
        alerts,
        [(rule, *alert) for rule, matches in expected.items() for alert in matches],
    )


def test_order_rules_differ_for_payments_at_deadline_and_before_creation(spark):
    pay_times = {1: 899, 2: 900, 3: 901, 4: -1, 6: 0}
    rows = [(order, "create", "", 0) for order in (1, 2, 3, 4, 5)] + [
        (5, "modify", "t", 1)
    ]
    rows += [(order, "pay", "t", time) for order, time in pay_times.items()]
    events = create_df(spark, "order_event", numbered(rows))
    expected = {
        orders.order_timeout_pattern: "paid timeout timeout timeout timeout",
        orders.order_timeout_warning: "paid paid timeout paid timeout",
        orders.order_pay_status: "paid paid_late paid_late paid timeout missing_create",
    }
    for rule, statuses in expected.items():
        assert_rows(
            rule(events).select("order_id", "status"), enumerate(statuses.split(), 1)
        )


def test_receipts_match_within_five_seconds_of_payment(spark):
    offsets = {"a": -6, "b": -5, "c": 5, "d": 6, "": 0, None: 0}
    events = create_df(
        spark, "order_event", numbered([(1, "modify", tx, 100) for tx in offsets])
    )
    rows = [(tx, "card", 100 + offset) for tx, offset in offsets.items()] + [
        ("c", "card", 100)
    ]
    receipts = create_df(spark, "receipt", numbered(rows))
    assert_rows(
        payments.tx_reconcile(events, receipts).select("status", "tx_id"),
        [("matched", tx) for tx in "bcc"]
        + [("unmatched_pay", tx) for tx in "ad"]
        + [("unmatched_receipt", tx) for tx in ("a", "d", "", None)],
    )


def test_business_day_starts_at_1600_utc_and_spanning_order_counts_in_both_days(spark):
    def make_row(site_name, quantity, epoch_ms):
        return (
            1,
            7,
            1,
            5,
            site_name,
            None,
            None,
            None,
            None,
            2**33,
            quantity,
            3,
            0,
            epoch_ms,
        )

    cutoff = MIDNIGHT + 16 * HOUR
    rows = [
        make_row("Old", 1, cutoff * 1000 - 1),
        make_row(None, 3, cutoff * 1000),
        make_row("New", -1, cutoff * 1000),
    ]
    assert_rows(
        sales.site_daily_gmv(create_df(spark, "sub_order", numbered(rows))),
        [
            (cutoff - 24 * HOUR, 5, "Old", 1, 1, 1, 2**33),
            (cutoff, 5, "New", 1, 2, 2, 2**34),
        ],
    )

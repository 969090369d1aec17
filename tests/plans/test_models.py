"""Check that models outperform their baselines on held-out data, without data leakage."""

from collections import Counter, defaultdict
from itertools import islice
from statistics import mean

from pyspark.sql.functions import col, desc

from shoptide.functions.times import DAY, HOUR
from shoptide.plans.ads.jobs import ad_click_anomaly_scores
from shoptide.plans.browsing import queries as browsing
from shoptide.plans.browsing.recommend import item_recommendations
from shoptide.plans.holdout import CUTOFF
from shoptide.plans.orders.jobs import order_timeout_risk
from shoptide.plans.traffic import queries as traffic
from shoptide.plans.traffic.forecast import category_view_forecast
from shoptide.session import changed_settings
from tests.helpers import (
    MIDNIGHT,
    assert_rows,
    append_rows,
    create_df,
    numbered,
    collect_rows,
    fetch_sql_rows,
    stage_widths,
)


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recs_by_user = defaultdict(list)
    views_sql = """
        SELECT user_id, item_id, epoch_s FROM ({{timed_views}})
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""
    for user, item, time in fetch_sql_rows(sample_dir, views_sql):
        (train if time < CUTOFF else holdout)[user].add(item)
    recommendations = collect_rows(browsing.item_recommendations(spark, sample_dir))
    for user, rank, item, score in sorted(recommendations):
        assert rank == len(recs_by_user[user]) + 1 and item not in train[user]
        assert all(score <= prev_score for _, prev_score in recs_by_user[user])
        recs_by_user[user].append((item, score))
    assert {
        user: len(dict(items)) for user, items in recs_by_user.items()
    } == dict.fromkeys(train, 10)

    viewer_counts = Counter(item for items in train.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))

    def compute_hit_rate(recommend) -> float:
        return mean(
            not holdout[user].isdisjoint(recommend(user))
            for user in train.keys() & holdout.keys()
        )

    baseline_hit_rate = compute_hit_rate(
        lambda user: islice(
            (item for item in popular_items if item not in train[user]), 10
        )
    )
    assert (
        compute_hit_rate(lambda user: dict(recs_by_user[user]))
        > 1.5 * baseline_hit_rate
    )


def test_crawler_is_recommended_exactly_its_unseen_items(spark):
    crawler_views = [(1, item, item % 3 or None, "pv", 0) for item in range(2500)]
    other_views = [(2, item, None, "pv", -10 * 365 * DAY) for item in (0, 5000, 5001)]
    excluded = [
        (3, 6000, 1, "pv", 100),
        (4, 6001, 1, "cart", 0),
        (None, 6002, 1, "pv", 0),
    ]
    events_df = create_df(
        spark, "user_behavior", numbered(crawler_views + other_views + excluded)
    )
    result = collect_rows(item_recommendations(events_df, cutoff=100))
    assert sorted(row[1:3] for row in result if row[0] == 1) == [(1, 5000), (2, 5001)]
    assert Counter(row[0] for row in result) == {1: 2, 2: 10}


def test_forecast_outperforms_previous_day_mean(spark, sample_dir):
    hourly_sql = (
        "SELECT hour_end, category_id, count(*) FROM ({{timed_views}}) GROUP BY ALL"
    )
    views = Counter({row[:2]: row[2] for row in fetch_sql_rows(sample_dir, hourly_sql)})
    categories = {
        category for end, category in views if end <= CUTOFF and category is not None
    }
    forecast = {
        row[:2]: row[2]
        for row in collect_rows(traffic.category_view_forecast(spark, sample_dir))
    }
    assert forecast.keys() == {
        (CUTOFF + n * HOUR, category) for n in range(1, 13) for category in categories
    }
    assert min(forecast.values()) >= 0

    baseline = {
        category: mean(views[CUTOFF - n * HOUR, category] for n in range(24))
        for category in categories
    }
    error = sum(abs(predicted - views[key]) for key, predicted in forecast.items())
    assert error < 0.7 * sum(abs(baseline[key[1]] - views[key]) for key in forecast)


def test_forecast_reproduces_daily_seasonality_despite_unrelated_rows(spark):
    def make_views(category, hours_from_cutoff, count):
        return [(1, 1, category, "pv", CUTOFF + hours_from_cutoff * HOUR)] * count

    seasonal = [
        row for hour in range(-60, 0) for row in make_views(1, hour, 1 + hour % 24)
    ]
    unrelated = (
        make_views(1, 0, 99)
        + make_views(2, 5, 9)
        + make_views(3, -40_000, 1)
        + make_views(None, -1, 9)
    )
    events_df = create_df(spark, "user_behavior", numbered(seasonal + unrelated))
    expected = [
        (CUTOFF + (hour + 1) * HOUR, category, count)
        for hour in range(30)
        for category, count in ((1, 1 + hour % 24), (3, 0))
    ]
    assert_rows(category_view_forecast(events_df, cutoff=CUTOFF, hours=30), expected)


def test_forecast_uses_old_history_and_partial_days(spark):
    def make_views(days_ago, hours, count):
        return [
            (1, 1, 1, "pv", CUTOFF - days_ago * DAY + hour * HOUR) for hour in hours
        ] * count

    history = numbered(make_views(40, range(24), 2) + make_views(39, range(12), 8))
    events_df = create_df(spark, "user_behavior", history)
    forecast_df = category_view_forecast(events_df, cutoff=CUTOFF, hours=24)
    expected = [round((0.7 * 24 * 2 + 12 * 8) / (0.7 * 24 + 12), 12)] * 12 + [2] * 12
    assert [row[2] for row in sorted(collect_rows(forecast_df))] == expected


def test_timeout_risk_ranks_timed_out_orders_higher(spark, sample_dir, tmp_path):
    events_path = f"{sample_dir}/order_event.parquet"
    lines_path = f"{sample_dir}/sub_order.parquet"
    scored = collect_rows(
        order_timeout_risk(spark, events_path, lines_path, str(tmp_path), cutoff=CUTOFF)
    )
    outcomes = fetch_sql_rows(sample_dir, "{{order_status_backfill}}")
    is_paid = {
        row[:2]: row[4] == "paid" for row in outcomes if row[1] and row[1] >= CUTOFF
    }
    risks = {row[:2]: row[2] for row in scored}
    assert risks.keys() == is_paid.keys()
    assert all(0 < risk < 1 for risk in risks.values())
    paid_risks, timeout_risks = (
        [risks[key] for key in is_paid if is_paid[key] is label]
        for label in (True, False)
    )
    assert (
        mean(
            timeout_risk > paid_risk
            for timeout_risk in timeout_risks
            for paid_risk in paid_risks
        )
        > 0.68
    )

    # The saved model must give the same scores when payments at or after the cutoff are removed.
    is_known = (col("event_type") == "create") | (col("epoch_s") < CUTOFF)
    spark.read.parquet(events_path).filter(is_known).write.parquet(
        str(tmp_path / "known")
    )
    rescored_df = order_timeout_risk(
        spark,
        str(tmp_path / "known"),
        lines_path,
        str(tmp_path),
        cutoff=CUTOFF,
        retrain=False,
    )
    assert_rows(rescored_df, scored)


def test_risk_model_learns_synthetic_rule_despite_edge_case_order_lines(
    spark, tmp_path
):
    events, lines = [], []
    for order in range(400):
        created_at = CUTOFF + (order - 300) * 100
        is_expensive = order % 3 == 0
        events += [(order, "create", "", created_at)] * (1 + order % 2)
        events.append((order, "pay", "t", created_at + (900 if is_expensive else 899)))
        line_items = [
            (2**33 if is_expensive else 50, 1, 0),
            (None, -1, 59),
            (2**50, 9, 60),
            (5, 0, None),
        ]
        for price, quantity, offset_s in line_items:
            epoch_ms = None if offset_s is None else (created_at + offset_s) * 1000
            lines.append(
                (
                    1,
                    order,
                    1,
                    order % 5 or None,
                    *[None] * 5,
                    price,
                    quantity,
                    1,
                    0,
                    epoch_ms,
                )
            )
    events += [
        (400, "create", "", CUTOFF),
        (401, "pay", "t", CUTOFF),
        (402, "create", "", None),
    ]
    input_paths = [
        append_rows(tmp_path, table, numbered(rows))
        for table, rows in (("order_event", events), ("sub_order", lines))
    ]
    scored_df = order_timeout_risk(
        spark, *input_paths, str(tmp_path / "out"), cutoff=CUTOFF
    )
    risks = dict(collect_rows(scored_df.select("order_id", "risk")))
    assert 0 < risks.pop(400) < 1
    assert {order: risk > 0.5 for order, risk in risks.items()} == {
        order: order % 3 == 0 for order in range(300, 400)
    }


def test_risk_defaults_to_one_half_without_training_data(spark, tmp_path):
    unlabeled = [(1, "create", "", CUTOFF - 899), (1, "pay", "t", CUTOFF - 1)]
    holdout = [
        (2, "create", "", CUTOFF),
        (2, "pay", "u", CUTOFF + 1),
        (None, "create", "", CUTOFF),
    ]
    events_path = append_rows(tmp_path, "order_event", numbered(unlabeled + holdout))
    lines_path = append_rows(tmp_path, "sub_order", [])
    scored_df = order_timeout_risk(
        spark, events_path, lines_path, str(tmp_path / "out"), cutoff=CUTOFF
    )
    assert_rows(scored_df, [(2, CUTOFF, 0.5)])


def test_fraud_below_click_limit_gets_highest_anomaly_scores(spark, tmp_path):
    normal_clicks = [
        (user, (user + click) % 40, "north", None, MIDNIGHT + 97 * user + 1000 * click)
        for user in range(300)
        for click in range(1 + user % 4)
    ]
    burst_clicks = [(1001, 1, None, None, MIDNIGHT + click // 3) for click in range(90)]
    multi_province_clicks = [
        (1002, n % 12, f"p{n % 7}", None, MIDNIGHT + 1500 * n) for n in range(48)
    ]
    invalid = [(None, 1, "north", None, MIDNIGHT), (1003, 1, "north", None, None)]
    source = append_rows(
        tmp_path,
        "ad_click",
        numbered(normal_clicks + burst_clicks + multi_province_clicks + invalid),
    )
    scored_df = ad_click_anomaly_scores(spark, source, str(tmp_path / "out"))
    ranked = scored_df.orderBy(desc("score")).collect()
    assert len(ranked) == 302
    assert {(row.user_id, row.click_count) for row in ranked[:2]} == {
        (1001, 90),
        (1002, 48),
    }
    assert ranked[1].score > 3 * ranked[2].score


def test_task_count_scales_with_candidate_items(spark):
    views = [(user, user % 3, 1, "pv", 0) for user in range(30)]
    events_df = create_df(spark, "user_behavior", numbered(views)).coalesce(1)
    with changed_settings(spark, {"spark.shoptide.taskRows": "20"}), stage_widths(
        spark
    ) as task_counts:
        recommendations = collect_rows(
            item_recommendations(events_df, cutoff=100).select("user_id", "item_id")
        )
    assert max(task_counts) >= 30
    unseen = [
        (user, item) for user in range(30) for item in range(3) if item != user % 3
    ]
    assert sorted(recommendations) == unseen


def test_salting_skewed_categories_does_not_change_recommendations(spark, monkeypatch):
    views = [
        (user, user * n % 23, n % 2, "pv", n) for user in range(20) for n in range(1, 5)
    ]
    events_df = create_df(spark, "user_behavior", numbered(views))
    expected = collect_rows(item_recommendations(events_df, cutoff=100))
    assert len(expected) == 200
    monkeypatch.setattr("shoptide.plans.browsing.recommend._USERS_PER_LANE", 3)
    monkeypatch.setattr("shoptide.plans.browsing.recommend._PLACES_PER_ROW", 4)
    assert_rows(item_recommendations(events_df, cutoff=100), expected)

"""Check that approximate queries stay within their documented error bounds."""

import math
from datetime import date

import pytest

from shoptide.functions.times import DAY
from shoptide.plans.items.queries import hot_items_approx
from shoptide.plans.orders.queries import pay_delay_quantiles_approx
from shoptide.plans.traffic import analysis, jobs, queries
from shoptide.sources.feeds import USER_BEHAVIOR
from shoptide.sources.inputs import load
from tests.helpers import (
    MIDNIGHT,
    assert_rows,
    create_df,
    numbered,
    collect_rows,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory) -> str:
    """Write a dataset whose user, item and order cardinalities far exceed any sketch's capacity."""
    dataset_dir = tmp_path_factory.mktemp("crowd")
    spark.range(600_000).selectExpr(
        "id AS seq",
        "IF(id % 50 = 0, NULL, pmod(xxhash64(id), 100000 * (1 + id % 3))) AS user_id",
        "BIGINT(pow(200000, pmod(xxhash64(id, 1), 100000) / 1e5)) AS item_id",
        "INT(nullif(id % 2, 0)) AS category_id",
        "'pv' AS behavior",
        f"{MIDNIGHT} + id % 3 * {DAY} + id % 7001 AS epoch_s",
    ).write.parquet(str(dataset_dir / "user_behavior.parquet"))
    spark.range(200_000).selectExpr(
        "id AS seq",
        "id DIV 2 AS order_id",
        "IF(id % 2 = 0, 'create', 'pay') AS event_type",
        "'' AS tx_id",
        f"{MIDNIGHT} + id % 2 * (pmod(xxhash64(id), 50000) - 10) AS epoch_s",
    ).write.parquet(str(dataset_dir / "order_event.parquet"))
    return str(dataset_dir)


@pytest.fixture(params=["awkward_dir", "crowd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_close_visitors(estimated, exact) -> None:
    """Assert that rows match, with a tolerance of 5% or 2 on the last column."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
    assert min(estimated.values()) >= 1


def test_hourly_visitor_estimates(spark, data_dir):
    exact_sql = """
        SELECT hour_end, count(*), count(DISTINCT user_id)
        FROM ({{timed_views}}) WHERE user_id IS NOT NULL GROUP BY ALL"""
    batch_df = analysis.unique_visitors_approx(load(spark, data_dir, USER_BEHAVIOR))
    for estimated_df in (queries.unique_visitors_approx(spark, data_dir), batch_df):
        _assert_close_visitors(
            collect_rows(estimated_df), fetch_sql_rows(data_dir, exact_sql)
        )


def test_visitor_rollup(spark, data_dir):
    exact_sql = """
        SELECT shop_day, IF(grouping(category_id) = 1, 'total', 'category'), category_id,
               count(*), count(DISTINCT user_id)
        FROM ({{timed_views}}) WHERE user_id IS NOT NULL GROUP BY shop_day, ROLLUP (category_id)"""
    estimated = collect_rows(queries.visitor_rollup_approx(spark, data_dir))
    _assert_close_visitors(estimated, fetch_sql_rows(data_dir, exact_sql))


def _assert_new_visitors(result_df, data_dir) -> None:
    exact = sorted(fetch_sql_rows(data_dir, "{{daily_visitors}}"))
    for (*fields, estimate), (*exact_fields, exact_new, _) in zip(
        sorted(collect_rows(result_df)), exact, strict=True
    ):
        assert fields == exact_fields
        assert max(exact_new - max(0.02 * exact_new, 2), 0) <= estimate <= exact_new


def test_new_visitors(spark, data_dir):
    _assert_new_visitors(queries.new_visitors_approx(spark, data_dir), data_dir)


def test_incremental_new_visitors_handles_filter_growth_and_reruns(
    spark, crowd_dir, tmp_path
):
    events_df = spark.read.parquet(f"{crowd_dir}/user_behavior.parquet")
    events_df.selectExpr("*", "seq % 3 AS part").write.partitionBy("part").parquet(
        str(tmp_path / "in")
    )
    for day in (0, 1, 1, 2):
        result_df = jobs.new_visitors_approx(
            spark, str(tmp_path / f"in/part={day}"), str(tmp_path)
        )
    _assert_new_visitors(result_df, crowd_dir)
    seen_df = spark.read.parquet(str(tmp_path / "seen"))
    assert "user_id" not in seen_df.columns
    assert seen_df.select("words").distinct().count() > 1
    assert (
        seen_df.filter(seen_df.day == date(2025, 3, 12)).count()
        < result_df.orderBy("day").first().uv / 2
    )


def test_frequent_items(spark, data_dir):
    counts_sql = """
        SELECT hour_end, item_id, count(*), sum(count(*)) OVER (PARTITION BY hour_end)::BIGINT
        FROM ({{timed_views}}) WHERE item_id IS NOT NULL GROUP BY hour_end, item_id"""
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, counts_sql)}
    estimated = {
        row[:2]: row[2:] for row in collect_rows(hot_items_approx(spark, data_dir))
    }
    assert {
        key for key, (views, total) in exact.items() if 100 * views >= total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        views, exact_total = exact[key]
        assert total == exact_total and 200 * views >= total
        assert abs(estimate - views) <= math.ceil(total / 200)


def test_pay_delay_quantiles(spark, data_dir):
    delays_sql = """
        SELECT date_trunc('hour', create_ts) + INTERVAL 1 HOUR,
               list(pay_delay_s ORDER BY pay_delay_s)
        FROM ({{order_status_backfill}}) WHERE pay_delay_s IS NOT NULL GROUP BY ALL"""
    exact = dict(fetch_sql_rows(data_dir, delays_sql))
    result = collect_rows(pay_delay_quantiles_approx(spark, data_dir))
    assert {row[0]: row[1] for row in result} == {
        end: len(delays) for end, delays in exact.items()
    }
    for end, count, *values in result:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            low = math.floor((quantile - 0.005) * count)
            high = math.ceil((quantile + 0.005) * count)
            assert value in exact[end][max(low - 1, 0) : high]


def test_bitmap_counts_users_with_colliding_hashes_once(spark):
    # Modulo 64, users 10 and 23 both hash to 29, and the other two both hash to 30.
    users = [10, 23, 10, 11, -(2**63)]
    events_df = create_df(
        spark, "user_behavior", numbered([(user, 1, 1, "pv", 0) for user in users])
    )
    assert_rows(analysis.unique_visitors_bitmap(events_df), [(3600, 4)])
    assert_rows(analysis.unique_visitors_bitmap(events_df, bits=64), [(3600, 2)])

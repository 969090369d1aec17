"""Tests for per-group top-k and leaderboard report formatting."""

import pytest
from pyspark.sql.functions import format_string, lit, timestamp_seconds

from shoptide.operators.ranking import format_leaderboard_report, top_k
from tests.helpers import MIDNIGHT, assert_rows, create_df, get_physical_plan


@pytest.mark.parametrize("k", [0, 2, 1500])
def test_top_k_keeps_first_k_rows_per_group(spark, k):
    df = spark.range(4000).selectExpr("id % 2 AS side", "id")
    expected = [(row_id % 2, row_id, row_id // 2 + 1) for row_id in range(2 * k)]
    assert_rows(top_k(df, ["side"], ["id"], k), expected)


def test_top_k_prunes_groups_before_final_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS side", "id")
    assert "3, Partial" in get_physical_plan(top_k(df, ["side"], ["id"], 3))
    assert "xxhash64" in get_physical_plan(top_k(df, ["side"], ["id"], 5000))


def test_report_is_sorted_by_rank_with_utc_timestamp_header(spark):
    window_end = MIDNIGHT + 4 * 3600 + 305
    ranking_df = create_df(spark, "rank int", [(10,), (2,), (1,)]).withColumn(
        "window_end", timestamp_seconds(lit(window_end))
    )
    report_df = format_leaderboard_report(
        ranking_df, format_string("#%d", "rank"), "--"
    )
    assert_rows(
        report_df, [(window_end, "时间：2025-03-12 04:05:05.0\n#1\n#2\n#10\n--")]
    )

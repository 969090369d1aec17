"""Tests for temporal joins against brute-force nested-loop implementations."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptide.operators.joins import (
    TimeRangeJoin,
    as_of_join,
    lookup_join,
    with_nearest_gap,
)
from shoptide.session import changed_settings
from tests.helpers import assert_rows, create_df, get_physical_plan

EVENTS_SCHEMA = "key bigint, epoch_s bigint, seq bigint"


def _make_events(seed: int) -> list[tuple[int, int, int]]:
    rng = random.Random(seed)
    keys = [0, 0, 0, 1, 2, 3, 10 + seed]
    return [
        (rng.choice(keys), rng.randint(-150, 150), 1000 * seed + n) for n in range(120)
    ]


@pytest.mark.parametrize(("lower", "upper"), [(-5, 5), (0, 0), (3, 20), (-9, -2)])
def test_time_range_join_matches_brute_force(spark, lower, upper):
    left = _make_events(1)
    right = _make_events(2)
    range_join = TimeRangeJoin(["key"], lower, upper)
    pairs = [
        (left_row[2], right_row[2])
        for left_row in left
        for right_row in right
        if left_row[0] == right_row[0] and lower <= right_row[1] - left_row[1] <= upper
    ]
    matched_seqs = {seq for pair in pairs for seq in pair}
    input_dfs = create_df(spark, EVENTS_SCHEMA, left), create_df(
        spark, EVENTS_SCHEMA, right
    )
    assert_rows(
        range_join.join(*input_dfs, "left").selectExpr(
            "left.seq AS one", "right.seq AS other"
        ),
        pairs + [(seq, None) for _, _, seq in left if seq not in matched_seqs],
    )
    assert_rows(
        range_join.right_without_partner(*input_dfs),
        [row for row in right if row[2] not in matched_seqs],
    )


def test_time_range_join_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="lower bound"):
        TimeRangeJoin(["key"], 1, 0)


@pytest.mark.parametrize("within", [0, 7])
def test_as_of_join_returns_latest_match_within_tolerance(spark, within):
    left, right = _make_events(3), _make_events(4)
    expected = []
    for key, time, seq in left:
        matches = [
            row[1:] for row in right if row[0] == key and 0 <= time - row[1] <= within
        ]
        expected.append((seq, max(matches)[1] if matches else None))
    right_df = create_df(spark, EVENTS_SCHEMA, right).withColumn("label", col("seq"))
    result_df = as_of_join(
        create_df(spark, EVENTS_SCHEMA, left), right_df, ["key"], within, "found"
    )
    assert_rows(result_df.select("seq", "found.label"), expected)


@pytest.mark.parametrize("spacing", [1, 20_000])
def test_nearest_gap_matches_brute_force(spark, spacing):
    rows = [
        (key, time * spacing, seq, side)
        for side, seed in ((False, 5), (True, 6))
        for key, time, seq in _make_events(seed)
    ]
    expected = [
        (
            seq,
            min(
                (abs(t - time) for k, t, _, s in rows if k == key and s != side),
                default=None,
            ),
        )
        for key, time, seq, side in rows
    ]
    result_df = with_nearest_gap(
        create_df(spark, f"{EVENTS_SCHEMA}, side boolean", rows), ["key"], "side"
    )
    assert_rows(result_df.select("seq", "nearest_gap_s"), expected)


def test_lookup_join_matches_null_keys(spark):
    df = create_df(spark, "key string", [(None,), ("a",), ("b",)])
    lookup_df = create_df(spark, "key string, value int", [(None, 1), ("a", 2)])
    assert_rows(lookup_join(df, lookup_df, ["key"]), [(None, 1), ("a", 2), ("b", None)])


def test_lookup_join_supports_aqe_skew_handling(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with changed_settings(spark, skew_join_conf):
        df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        total_df = joined_df.agg(F.sum(col("id") + col("count")))
        total_df.collect()
    assert "skew=true" in get_physical_plan(total_df)

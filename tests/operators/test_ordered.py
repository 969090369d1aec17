"""Tests for sliced window functions against a sequential per-key implementation."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptide.operators.ordered import OrderedWindow
from tests.helpers import assert_rows, create_df, get_physical_plan


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("keys", [["key"], []])
def test_window_functions_are_correct_across_slice_boundaries(spark, keys):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            rng.choice(["a", "é", "～", "😀", 'quo"te']),
            2**60 + seq,
            rng.choice([None] * 30 + [rng.randrange(1000)]),
        )
        for seq in range(600)
    ]
    window = OrderedWindow.by(
        create_df(spark, "key string, text string, seq bigint, v bigint", rows),
        keys,
        ["text", "seq"],
    )
    assert window.sliced.select("slice").distinct().count() > 10
    result_df = (
        window.with_previous("before", "seq")
        .with_next("after", "seq")
        .with_latest("latest", col("v"))
        .with_earlier_max("record", "v")
        .with_number("number")
        .rows.selectExpr(
            "seq", "before.seq AS b", "after.seq AS a", "latest", "record", "number"
        )
    )

    def get_group_key(row):
        return str(row[0]) if keys else ""

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), *row[1:3])), get_group_key
    ):
        _, _, seqs, values = zip(*group, strict=True)
        padded_seqs = [None, *seqs, None]
        for index, seq in enumerate(seqs):
            preceding = [value for value in values[:index] if value is not None]
            latest = (
                values[index] if values[index] is not None else [None, *preceding][-1]
            )
            preceding_max = max(preceding, default=None)
            expected.append(
                (
                    seq,
                    padded_seqs[index],
                    padded_seqs[index + 2],
                    latest,
                    preceding_max,
                    index + 1,
                )
            )
    assert_rows(result_df, expected)


def test_splits_skewed_key_with_tied_timestamps_into_small_slices(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "0L AS time", "id AS seq"
    )
    slice_counts_df = (
        OrderedWindow.by(df, ["key"], ["time", "seq"])
        .sliced.groupBy("key", "slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 600_000 / 12


def test_uses_single_shuffle_without_skewed_keys(spark):
    df = spark.range(50_000).selectExpr("id % 1000 AS key", "id AS seq")
    plan = get_physical_plan(
        OrderedWindow.by(df, ["key"], ["seq"]).with_number("number").rows
    )
    assert plan.count("Exchange") == 1

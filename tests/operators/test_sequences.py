"""Compare event pattern operators with sequential per-key reference implementations."""

import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import col

from shoptide.operators.bursts import detect_bursts, aggregate_by_second
from shoptide.operators.sequences import FollowUpPattern, funnel, match_one_to_one
from tests.helpers import assert_rows, create_df

EVENTS_SCHEMA = "key bigint, epoch_s bigint, seq bigint, flag boolean"


def _make_events(seed: int, count: int, seconds: int, flagged: float) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            rng.choice([0, 0, 0, 0, 1, rng.randrange(30)]),
            rng.randint(-seconds, seconds),
            seq,
            rng.random() < flagged,
        )
        for seq in range(count)
    ]


def _find_expected_bursts(events, within: int) -> list[tuple]:
    bursts = []
    for key, group in groupby(sorted(events), itemgetter(0)):
        burst = []
        for _, time, seq, is_hit in [*group, (key, float("inf"), None, False)]:
            if burst and time > burst[0][0] + within:
                bursts.append((key, *burst[0], burst[-1][0], len(burst)))
                burst = []
            burst = [*burst, (time, seq)] if is_hit else []
    return bursts


@pytest.mark.parametrize(
    ("within", "hit_share"), [(2, 1.0), (2, 0.8), (0, 0.9), (7, 0.99), (1000, 0.9995)]
)
def test_detects_bursts_across_block_boundaries(spark, within, hit_share):
    events = _make_events(within, count=12_000, seconds=2000, flagged=hit_share)
    per_second_df = aggregate_by_second(
        create_df(spark, EVENTS_SCHEMA, events), ["key"], col("flag")
    )
    bursts_df = detect_bursts(per_second_df, ["key"], within).select(
        "key", "epoch_s", "first_seq", "last_s", "hits"
    )
    assert_rows(bursts_df, _find_expected_bursts(events, within))


@pytest.mark.parametrize(("within", "count"), [(600, 6000), (5000, 900), (100_000, 40)])
def test_detects_bursts_across_day_boundaries(spark, within, count):
    events = _make_events(within, count, seconds=400_000, flagged=0.998)
    per_second_df = aggregate_by_second(
        create_df(spark, EVENTS_SCHEMA, events), ["key"], col("flag")
    )
    bursts_df = detect_bursts(per_second_df, ["key"], within).select(
        "key", "epoch_s", "first_seq", "last_s", "hits"
    )
    assert_rows(bursts_df, _find_expected_bursts(events, within))


@pytest.mark.parametrize("within", [1, 10])
def test_detects_follow_up_within_time_limit(spark, within):
    events = _make_events(within, count=400, seconds=100, flagged=0.2)
    follow_ups = [event for event in events if event[3]]
    expected = [
        (
            seq,
            any(
                k == key and (time, seq) < (t, s) and t < time + within
                for k, t, s, _ in follow_ups
            ),
        )
        for key, time, seq, is_follow_up in events
        if not is_follow_up
    ]
    pattern = FollowUpPattern(["key"], ~col("flag"), col("flag"), within)
    assert_rows(
        pattern.judge(create_df(spark, EVENTS_SCHEMA, events)).select(
            "seq", "followed"
        ),
        expected,
    )


@pytest.mark.usefixtures("tiny_slices")
def test_one_to_one_matching_agrees_with_greedy_reference(spark):
    events = _make_events(1, count=500, seconds=400, flagged=0.5)
    events += [(99, time, 1000 + time, time % 2 == 0) for time in range(301)]
    partners, pending = {}, None
    for event in sorted(events, key=itemgetter(0, 1, 3, 2)):
        key, time, seq, side = event
        if (
            pending
            and pending[0] == key
            and pending[3] != side
            and time - pending[1] <= 5
        ):
            partners[seq], partners[pending[2]], pending = pending[2], seq, None
        else:
            partners[seq], pending = None, event
    matched_df = match_one_to_one(
        create_df(spark, EVENTS_SCHEMA, events), ["key"], "flag", 5
    )
    assert_rows(matched_df.select("seq", "partner_seq"), list(partners.items()))


def test_funnel_steps_count_only_in_order(spark):
    steps_by_path = {
        "abcd": 4,
        "dcba": 1,
        "bacbd": 2,
        "axbxcx": 3,
        "badcbdcd": 4,
        "bcd": 0,
    }
    rows = [
        (path, step, time) for path in steps_by_path for time, step in enumerate(path)
    ]
    funnel_df = funnel(
        create_df(spark, "path string, step string, time bigint", rows),
        ["path"],
        col("time"),
        {step: col("step") == step for step in "abcd"},
    )
    expected = [
        (path, *[n < steps for n in range(4)])
        for path, steps in steps_by_path.items()
        if steps
    ]
    assert_rows(funnel_df.drop("entered"), expected)

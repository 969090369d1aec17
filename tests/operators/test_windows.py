"""Compare sliding window aggregations with a brute-force count per window."""

import random
from collections import Counter, defaultdict

import pytest

from shoptide.operators.windows import SlidingWindows
from tests.helpers import assert_rows, create_df

# Cover slides that divide, do not divide, equal and exceed the window size.
WINDOW_SIZES_AND_SLIDES = [(60, 5), (50, 15), (30, 30), (10, 25), (127, 1)]


def _make_events(seed: int) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    return [
        (min(rng.randrange(30), rng.randrange(30)), rng.randint(-700, 700))
        for _ in range(600)
    ]


def _compute_expected_counts(events, size: int, slide: int) -> Counter:
    counts = Counter()
    for key, time in events:
        for start in range(time - time % slide, time - size, -slide):
            counts[start + size, key] += 1
    return counts


@pytest.mark.parametrize(("size", "slide"), WINDOW_SIZES_AND_SLIDES)
def test_counts_and_top_n_match_brute_force(spark, size, slide):
    events = _make_events(size)
    windows = SlidingWindows(size, slide)
    expected = _compute_expected_counts(events, size, slide)
    count_ranges_df = windows.counts(
        create_df(spark, "key bigint, epoch_s bigint", events), ["key"]
    )
    assert_rows(
        windows.expand(count_ranges_df),
        [(*group, cnt) for group, cnt in expected.items()],
    )

    entries_by_window = defaultdict(list)
    for (end, key), cnt in expected.items():
        entries_by_window[end].append((-cnt, key))
    expected_top_n = [
        (end, rank, key, -neg_cnt)
        for end, entries in entries_by_window.items()
        for rank, (neg_cnt, key) in enumerate(sorted(entries)[:2], 1)
    ]
    assert_rows(windows.leaders(count_ranges_df, "key", 2), expected_top_n)


def test_window_end_is_exclusive_and_null_keys_are_counted(spark):
    windows = SlidingWindows(10, 5)
    df = create_df(spark, "key string, epoch_s bigint", [(None, 9), (None, 10)])
    assert_rows(
        windows.expand(windows.counts(df, ["key"])),
        [(10, None, 1), (15, None, 2), (20, None, 1)],
    )


def test_row_count_before_expansion_does_not_grow_with_window_overlap(spark):
    df = create_df(
        spark, "key bigint, epoch_s bigint", [(key, 1000 * key) for key in range(50)]
    )
    assert SlidingWindows(3600, 5).counts(df, ["key"]).count() <= 2 * 50


@pytest.mark.parametrize(("size", "slide"), [(0, 5), (10, 0), (-10, 5)])
def test_size_and_slide_must_be_positive(size, slide):
    with pytest.raises(ValueError, match="positive"):
        SlidingWindows(size, slide)

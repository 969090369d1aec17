"""A small micro-batch writes only a few rows, regardless of state size. Test data is synthetic."""

import pytest

from tests.helpers import MIDNIGHT, append_rows, numbered, rows_written
from tests.streaming.test_resume import LIVE_JOBS

NUM_KEYS = 3000


def request(key: int, second: int) -> tuple:
    return (
        f"192.0.2.1 - - 12/03/2025:00:{second // 60:02d}:{second % 60:02d} +0000 GET /{key}",
    )


def creation(key: int, second: int) -> tuple:
    return key, "create", "", MIDNIGHT + second


def view(key: int, second: int) -> tuple:
    return key * 1000, key, 1, "pv", MIDNIGHT + second


def cart(key: int, second: int) -> tuple:
    return key, key, 1, "cart", MIDNIGHT + second


def failure(key: int, second: int) -> tuple:
    return key, "", "fail", MIDNIGHT + second


def sale(key: int, second: int) -> tuple:
    return 1, 1, 1, 5, None, 1, None, 1, key, 10, 1, 1, 0, (MIDNIGHT + second) * 1000


@pytest.mark.parametrize(
    ("name", "table", "event", "settings"),
    [
        ("hot_urls", "access_log", request, {"delay": 5, "top": 1}),
        (
            "hot_urls_revised",
            "access_log",
            request,
            {"size": 60, "slide": 30, "top": 1},
        ),
        ("order_timeout_pattern", "order_event", creation, {}),
        ("order_pay_status", "order_event", creation, {}),
        ("abandoned_carts", "user_behavior", cart, {}),
        ("unique_visitors_bitmap", "user_behavior", view, {}),
        ("login_fail_consecutive", "login_event", failure, {}),
        ("top_merchandise", "sub_order", sale, {"top": 1}),
    ],
)
def test_small_batch_writes_few_rows_with_large_state(
    spark, tmp_path, name, table, event, settings
):
    def run_job(events, first_seq):
        source = append_rows(tmp_path, table, numbered(events, first_seq))
        LIVE_JOBS[name](spark, source, output_path, **settings)

    output_path = str(tmp_path / "out")
    run_job(
        [*(event(key, 0) for key in range(NUM_KEYS)), event(NUM_KEYS, 20)], first_seq=0
    )
    with rows_written(output_path) as row_counts:
        run_job(
            [event(NUM_KEYS + 1, 21), event(NUM_KEYS + 2, 40)], first_seq=NUM_KEYS + 1
        )
    assert 0 < row_counts["_state"] <= 2
    assert row_counts.total() < 20

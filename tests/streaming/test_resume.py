"""A streaming job that is stopped and resumed between input chunks matches a single-pass run.

With late events, the single-pass result excludes the rows that the job recorded as late.
"""

import random
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from shoptide import catalog
from shoptide.functions.times import DAY
from shoptide.plans.definitions import has_sql_definition
from shoptide.plans.items.jobs import late_view_ledger
from shoptide.streaming.micro_batch import MicroBatch
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, SHORT_WAIT_SECONDS, UNTIL_CLOSED
from tests.awkward import MAX_OUT_OF_ORDERNESS, generate_edge_case_tables
from tests.helpers import (
    MIDNIGHT,
    assert_matches_reference_sql,
    assert_rows,
    append_rows,
)

LIVE_JOBS = {
    name: job
    for name, job in catalog.discover_jobs().items()
    if catalog.supports_streaming(job) and has_sql_definition(name)
}
# In these jobs, a late event may count in only some of its windows. The ledger test covers that.
SLIDING_WINDOW_JOBS = {
    "ad_clicks_by_province",
    "hot_items",
    "hot_urls",
    "hot_urls_revised",
    "marketing_by_channel",
    "marketing_total",
    "url_ranking_full",
}


def _drop_late_rows(rows: list[tuple], late_dir) -> list[tuple]:
    file_seqs = [
        pq.read_table(path)["seq"].to_pylist() for path in late_dir.rglob("*.parquet")
    ]
    late_counts = Counter(seq for seqs in file_seqs for seq in seqs)
    on_time_rows = []
    for row in rows:
        late_counts[row[0]] -= 1
        on_time_rows += [row] * (late_counts[row[0]] < 0)
    return on_time_rows


def run_and_check_incrementally(
    spark, base_dir, name: str, seed: int, deliveries: int
) -> None:
    """Split each input at random offsets, run the job on each chunk, and check the final result."""
    job = LIVE_JOBS[name]
    rng = random.Random(f"{name} {seed}")
    tables = generate_edge_case_tables(seed, stragglers=name not in SLIDING_WINDOW_JOBS)
    chunks = {}
    for parameter in catalog.get_positional_parameters(job)[1:-1]:
        table = "sub_order_message" if parameter == "messages" else parameter
        offsets = sorted(rng.sample(range(100, 400), deliveries - 1))
        chunks[table] = [
            tables[table][start:end] for start, end in pairwise([0, *offsets, None])
        ]

    for index in range(deliveries):
        inputs = [
            append_rows(base_dir, table, rows[index]) for table, rows in chunks.items()
        ]
        # Randomize whether the run that closes the input gets the last chunk or no new data.
        if index < deliveries - 1 or rng.random() < 0.5:
            job(spark, *inputs, str(base_dir / "output"), pace=UNTIL_CAUGHT_UP)
    result_df = job(spark, *inputs, str(base_dir / "output"), pace=UNTIL_CLOSED)
    for table in chunks:
        late_dir = base_dir / "output/late" / table.removesuffix("_message")
        append_rows(base_dir / "used", table, _drop_late_rows(tables[table], late_dir))
    assert_matches_reference_sql(result_df, name, str(base_dir / "used"))


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_resumed_job_matches_reference_sql(spark, tmp_path, caplog, name):
    assert MAX_OUT_OF_ORDERNESS <= SHORT_WAIT_SECONDS
    run_and_check_incrementally(spark, tmp_path, name, seed=2, deliveries=3)
    assert "later than its delay" not in caplog.text


def test_ledger_classifies_every_row_and_matches_rankings(spark, tmp_path):
    rows = generate_edge_case_tables(seed=2, stragglers=True)["user_behavior"]
    rows.insert(200, (0, 1, 1, 1, "pv", MIDNIGHT + 365 * DAY))
    expected = []
    counts = Counter()
    max_event_time = -DAY
    for start, end in pairwise([0, 150, 300, 420, None]):
        watermark = max_event_time
        for seq, _, item_id, _, behavior, event_time in rows[start:end]:
            if behavior != "pv" or None in (item_id, event_time) or seq == 0:
                outcome = (
                    "filtered" if behavior != "pv" else "invalid" if seq else "future"
                )
                expected.append((seq, outcome, 0))
                continue
            window_ends = [
                event_time // 300 * 300 + 300 * step for step in range(1, 13)
            ]
            open_windows = [
                (end_time, item_id) for end_time in window_ends if end_time > watermark
            ]
            outcome = {12: "counted", 0: "late"}.get(len(open_windows), "partly_late")
            expected.append((seq, outcome, len(open_windows)))
            counts.update(open_windows)
            max_event_time = max(max_event_time, event_time)
        source = append_rows(tmp_path, "user_behavior", rows[start:end])
        pace = UNTIL_CAUGHT_UP if end else UNTIL_CLOSED
        ledger_df = late_view_ledger(
            spark, source, str(tmp_path / "out"), top=9, pace=pace
        )

    assert len({outcome for _, outcome, _ in expected}) == 6
    assert_rows(ledger_df, expected)
    rankings_df = spark.read.parquet(str(tmp_path / "out/rankings")).drop(
        "rank", "batch"
    )
    assert_rows(rankings_df, [(*key, count) for key, count in counts.items()])
    late_df = spark.read.parquet(str(tmp_path / "out/late/user_behavior")).select(
        *ledger_df.columns
    )
    assert_rows(late_df, [row for row in expected if row[1].endswith("late")])


@pytest.mark.parametrize(
    "name", ["login_fail_pattern", "ad_blacklist", "unique_visitors_running"]
)
def test_batch_is_recomputed_identically_after_cache_loss(
    spark, tmp_path, monkeypatch, name
):
    # Without the cache, every action reruns the stateful operator, as after losing an executor.
    monkeypatch.setattr(MicroBatch, "hold", lambda batch, df: df)
    run_and_check_incrementally(spark, tmp_path, name, seed=5, deliveries=2)

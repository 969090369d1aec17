"""Tests for row classification during micro-batch ingestion, and for its query cost."""

import pytest

from shoptide.functions.times import DAY
from shoptide.plans.items.jobs import late_view_ledger
from shoptide.streaming.micro_batch import MicroBatch
from tests.helpers import MIDNIGHT, assert_rows, append_rows, get_physical_plan

WEEK = 7 * DAY


def view(seq: int, offset_s: int) -> tuple:
    return seq, 1, 1, 1, "pv", MIDNIGHT + offset_s


@pytest.fixture
def outcomes(spark, tmp_path):
    """Return a function that runs the ledger job on new rows and returns their outcomes."""

    def run(*rows):
        source = append_rows(tmp_path, "user_behavior", rows)
        ledger = late_view_ledger(spark, source, str(tmp_path / "out"))
        return ledger.filter(ledger.seq.isin([row[0] for row in rows])).select(
            "seq", "outcome"
        )

    return run


def test_typical_batch_is_aggregated_once_and_classified_in_one_step(
    spark, outcomes, monkeypatch
):
    def spy_collect(df):
        collect_plans.append(get_physical_plan(df))
        return collect(df)

    def spy_append(batch, **tables):
        write_plans.update({name: get_physical_plan(df) for name, df in tables.items()})
        append(batch, **tables)

    df_class = type(spark.range(0))
    collect_plans = []
    write_plans = {}
    collect = df_class.collect
    append = MicroBatch.append
    monkeypatch.setattr(df_class, "collect", spy_collect)
    monkeypatch.setattr(MicroBatch, "append", spy_append)
    bad_rows = (
        (3, 1, None, 1, "pv", 0),
        (4, 1, 1, 1, "pv", None),
        (5, None, None, None, None, None),
    )
    classified_df = outcomes(view(1, 0), view(1, 0), view(2, -9 * WEEK), *bad_rows)
    counted_rows = (1, "counted"), (1, "counted"), (2, "counted")
    assert_rows(
        classified_df, [*counted_rows, (3, "invalid"), (4, "invalid"), (5, "filtered")]
    )
    assert len(collect_plans) == 1
    for table in ("late/user_behavior", "quarantine/user_behavior"):
        condition = next(
            line for line in write_plans[table].splitlines() if "Filter " in line
        )
        assert 0 < condition.count("isnotnull(heartbeat_s") <= 3


def test_events_over_a_week_past_lower_median_are_quarantined_as_future(
    spark, tmp_path, outcomes
):
    assert_rows(outcomes(), [])
    boundary_df = outcomes(
        view(1, 0), view(2, 299), view(3, WEEK + 299), view(4, WEEK + 300)
    )
    assert_rows(
        boundary_df, [(1, "counted"), (2, "counted"), (3, "counted"), (4, "future")]
    )
    outlier_df = outcomes(view(5, WEEK), view(6, WEEK - 1), view(7, 50 * WEEK))
    assert_rows(outlier_df, [(5, "counted"), (6, "partly_late"), (7, "future")])
    assert_rows(outcomes(view(8, -WEEK), view(9, WEEK)), [(8, "late"), (9, "future")])
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine/user_behavior"))
    assert_rows(
        quarantine.select("seq", "reason"), [(seq, "future_time") for seq in (4, 7, 9)]
    )


def test_ledger_disables_rocksdb_disk_preallocation(spark, outcomes, monkeypatch):
    def capture_conf(batch, **tables):
        conf_values.add(batch.rows.sparkSession.conf.get(conf_key, None))

    conf_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    conf_values = set()
    monkeypatch.setattr(MicroBatch, "append", capture_conf)
    outcomes(view(1, 0))
    assert conf_values == {"false"}
    assert spark.conf.get(conf_key, None) is None

"""Tests for text file sources, which assign sequence numbers to lines in write order."""

import os

import pytest

from shoptide.plans.ingest.jobs import ingest
from shoptide.plans.logins.jobs import login_fail_consecutive
from shoptide.plans.urls.jobs import hot_urls
from shoptide.session import changed_settings
from shoptide.streaming.pace import UNTIL_CAUGHT_UP, UNTIL_CLOSED
from tests.helpers import MIDNIGHT, assert_rows


@pytest.mark.parametrize("pace", [None, UNTIL_CAUGHT_UP])
def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, pace):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    for mtime, (name, users) in enumerate(
        [("z.csv", range(900)), ("a.csv", range(900, 1000))], 1
    ):
        (input_dir / name).write_text("".join(f"{user},1,1,pv,5\n" for user in users))
        os.utime(input_dir / name, (mtime, mtime))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        ingested_df = ingest(
            spark,
            f"text:{input_dir}",
            str(tmp_path / "out"),
            feed="user_behavior",
            pace=pace,
        )
    assert_rows(
        ingested_df.select("seq", "user_id"), [(seq, seq) for seq in range(1000)]
    )


def test_arrival_order_is_preserved_across_runs(spark, tmp_path):
    # The IP addresses are synthetic.
    input_dir = tmp_path / "logins"
    output = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "b.csv").write_text(
        "1,192.0.2.1,fail,42\n1,192.0.2.1,success,44\n1,192.0.2.1,fail,43\n"
    )
    assert_rows(login_fail_consecutive(spark, f"text:{input_dir}", output), [])
    (input_dir / "a.csv").write_text("1,192.0.2.2,fail,44\n")
    alerts = login_fail_consecutive(spark, f"text:{input_dir}", output)
    assert_rows(alerts, [(1, 43, 44, "login fail in 2 seconds.")])


def test_single_file_stream_quarantines_malformed_lines_with_raw_text(spark, tmp_path):
    # Both log lines are synthetic.
    log = tmp_path / "server.log"
    log.write_text("192.0.2.1 - - 12/03/2025:00:00:01 +0000 GET /cart\ncut sho\n")
    ranking = hot_urls(
        spark, f"text:{log}", str(tmp_path / "out"), slide=600, pace=UNTIL_CLOSED
    )
    assert_rows(ranking, [(MIDNIGHT + 600, 1, "/cart", 1)])
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine/request"))
    assert_rows(quarantine.select("line", "reason"), [("cut sho", "too_few_fields")])

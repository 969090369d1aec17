"""Tests for running jobs and analyses from the command line. Test data is synthetic."""

import pytest

from shoptide import catalog
from shoptide.cli import build_parser, main
from tests.helpers import assert_rows


@pytest.fixture
def paths(tmp_path) -> list[str]:
    (tmp_path / "views.csv").write_text("1,7,1,pv,100\n1,7,1,pv,110\n1,8,1,pv,110\n")
    return ["--input", f"text:{tmp_path}/views.csv", "--output", str(tmp_path / "out")]


def test_streaming_job_with_options_heartbeat_and_watch(spark, tmp_path, paths, capsys):
    job_args = [
        "run",
        "hot_items",
        *paths,
        "--size",
        "2m",
        "--slide",
        "2m",
        "--top",
        "1",
    ]
    main(job_args)
    main(["heartbeat", *paths[2:], "--epoch-s", "1000"])
    main(["--show", "5", *job_args, "--until", "caught_up"])
    rankings_path = str(tmp_path / "out/rankings")
    assert_rows(spark.read.parquet(rankings_path).drop("batch"), [(120, 1, 7, 2)])
    assert "item_id" in capsys.readouterr().out
    main(["watch", "--input", rankings_path, "--label", "hot", "--no-follow"])


def test_analysis_output_is_stored_under_analysis_name(spark, tmp_path, paths):
    main(["analyze", "page_views", *paths, "--size", "105"])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out/page_views")), [(105, 1), (210, 2)]
    )


@pytest.mark.parametrize(
    "wrong", [["--size", "soon"], ["--until", "never"], ["--colour", "red"]]
)
def test_invalid_options_are_rejected_before_spark_starts(paths, wrong):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "hot_items", *paths, *wrong])


def test_every_job_and_analysis_prints_help(capsys):
    parser = build_parser()
    for command, names in (
        ("run", catalog.discover_jobs()),
        ("analyze", catalog.discover_analyses()),
    ):
        for name in names:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([command, name, "--help"])
            assert "--output" in capsys.readouterr().out

"""Work directories follow the session's configuration, and its settings override defaults."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from shoptide.session import (
    changed_settings,
    use_default_settings,
    limit_task_size,
    new_work_dir,
)


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_work_dir(spark, "test")
    second_dir = new_work_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(checkpoint_dir)


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_dir(mock_spark, "test")


def test_defaults_apply_only_to_unset_keys_and_revert_on_exit(spark):
    with use_default_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.shoptide.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.shoptide.test") == "on"
    assert spark.conf.get("spark.shoptide.test", None) is None


def test_limit_task_size_scales_parallelism_and_keeps_stricter_settings(spark):
    shuffle_key = "spark.sql.shuffle.partitions"
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    with changed_settings(spark, {max_bytes_key: "1GB"}):
        with limit_task_size(spark, rows=49_500_000):
            assert (spark.conf.get(shuffle_key), spark.conf.get(max_bytes_key)) == (
                "50",
                str(8 << 20),
            )
        with limit_task_size(spark, rows=1000):
            assert (spark.conf.get(shuffle_key), spark.conf.get(max_bytes_key)) == (
                "8",
                "1GB",
            )
    with changed_settings(spark, {max_bytes_key: "64k"}), limit_task_size(
        spark, stored_bytes=20 << 20
    ):
        assert (spark.conf.get(shuffle_key), spark.conf.get(max_bytes_key)) == (
            "8",
            "64k",
        )

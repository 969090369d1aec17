"""Spark session helpers for parallelism, shared working directories and configuration."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shoptide import files

# Sets the directory for intermediate tables in local mode when no checkpoint directory is set.
WORK_DIR_ENV_VAR = "SHOPTIDE_WORK_DIR"

# Target number of rows or compressed bytes per task within :func:`limit_task_size`.
TASK_ROWS_SETTING = "spark.shoptide.taskRows"
TASK_BYTES_SETTING = "spark.shoptide.taskBytes"
_DEFAULT_TASK_ROWS = "1000000"
_DEFAULT_TASK_BYTES = "8m"


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for running jobs. Any other session works too, in any time zone."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A streaming micro-batch uses more generated classes than the default cache holds.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    return builder.getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot choose one."""
    key = "spark.sql.shuffle.partitions"
    if spark.conf.get(key, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(key))


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new folder that every executor can reach, under ``spark.checkpoint.dir``.

    It is removed when the application ends. Only a single-machine session may leave the setting
    out; it then works under ``$SHOPTIDE_WORK_DIR`` or, failing that, in its warehouse.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = os.environ.get(WORK_DIR_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return files.create_temp_directory(spark, base_dir, label)


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings with ``values``, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply ``defaults`` for any keys that the session has not set."""
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return changed_settings(spark, unset)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def limit_task_size(
    spark: SparkSession, *, rows: int = 0, stored_bytes: int = 0
) -> AbstractContextManager:
    """Temporarily limit task size by scaling the task count with ``rows`` or ``stored_bytes``.

    Spark uses a fixed number of shuffle partitions and splits files and shuffles by compressed
    size, but narrow rows take over ten times that space when sorted or grouped. Existing settings
    that produce smaller tasks are preserved, and nothing changes if the data fits in one task.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS))
    bytes_per_task = _parse_byte_size(
        spark.conf.get(TASK_BYTES_SETTING, _DEFAULT_TASK_BYTES)
    )
    num_tasks = max(rows // rows_per_task, stored_bytes // bytes_per_task) + 1
    size_limits = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.files.openCostInBytes": bytes_per_task // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2
        * bytes_per_task,
        # Parquet files can only be split across tasks at row group boundaries.
        "parquet.block.size": bytes_per_task,
    }
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, get_shuffle_partitions(spark))
        )
    }
    for key, size in size_limits.items():
        settings[key] = min(
            spark.conf.get(key, None) or str(size), str(size), key=_parse_byte_size
        )
    return changed_settings(spark, settings if num_tasks > 1 else {})


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

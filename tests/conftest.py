"""Shared SparkSession and test data fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shoptide.operators.ordered import MIN_SLICE_ROWS_KEY
from shoptide.session import build_session, changed_settings
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables

# Thousands of tiny queries run faster without the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shoptide-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables: two days of data for a small shop."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with ties, nulls, hot keys and very late rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_tables(seed=1, stragglers=True)
    )


@pytest.fixture
def tiny_slices(spark: SparkSession):
    """Lower the minimum slice size so ordered scans split keys with only a few rows."""
    with changed_settings(spark, {MIN_SLICE_ROWS_KEY: "3"}):
        yield

"""Helpers for building small test tables and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.definitions import expand
from shoptide.session import changed_settings
from shoptide.sources.feeds import FEED_LINE_SCHEMA, FEEDS, REQUEST, SUB_ORDER

SCHEMAS = {name: feed.schema for name, feed in FEEDS.items() if feed != REQUEST} | {
    "access_log": REQUEST.raw_schema,
    "sub_order_message": SUB_ORDER.raw_schema,
    "feed_line": FEED_LINE_SCHEMA,
}

# 2025-03-12 00:00:00 UTC, aligned to hour, window and UTC day boundaries.
MIDNIGHT = 1_741_737_600

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}


def _to_arrow_table(schema: str, rows) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a table name or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS.get(schema, schema), rows))


def append_rows(folder: Path, table: str, rows) -> str:
    """Append ``rows`` to a table in ``folder`` as a new Parquet file, and return the table path."""
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[table], rows),
        path / f"{len(list(path.iterdir()))}.parquet",
    )
    return str(path)


def write_tables(folder: Path, **tables) -> str:
    """Write each of ``tables`` into ``folder``."""
    for table, rows in tables.items():
        append_rows(folder, table, rows)
    return str(folder)


def numbered(rows, start: int = 1) -> list[tuple]:
    """Prepend an incrementing ``seq`` to each row, in input order."""
    return [(seq, *row) for seq, row in enumerate(rows, start)]


def _normalize_value(value):
    if isinstance(value, datetime):
        return (value if value.tzinfo else value.replace(tzinfo=UTC)).timestamp()
    return round(value, 12) if isinstance(value, float) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as tuples, converting timestamps to Unix seconds."""
    return [
        tuple(map(_normalize_value, row.values())) for row in df.toArrow().to_pylist()
    ]


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the ``expected`` rows, in any order."""
    actual = Counter(collect_rows(df))
    expected = Counter(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:5]}, missing {missing[:5]}"


def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{source}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Expand ``{{definitions}}`` in ``sql``, run it over ``data_dir`` and return the rows."""
    return [
        tuple(map(_normalize_value, row))
        for row in _connect_duckdb(data_dir).sql(expand(sql)).fetchall()
    ]


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the named reference query."""
    relation = _connect_duckdb(data_dir).sql(expand(f"{{{{{query_name}}}}}"))
    assert df.columns == relation.columns
    expected = [tuple(map(_normalize_value, row)) for row in relation.fetchall()]
    assert expected, "the data gives nothing to compare"
    assert_rows(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, including any adaptive query execution changes so far."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def rows_written(folder: str) -> Iterator[Counter]:
    """Count rows in Parquet files added inside the block, by top-level table. Populated on exit."""
    existing_files = set(Path(folder).rglob("*.parquet"))
    row_counts = Counter()
    yield row_counts
    for path in set(Path(folder).rglob("*.parquet")) - existing_files:
        row_counts[path.relative_to(folder).parts[0]] += pq.read_metadata(path).num_rows


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Record each stage's task count, with partition coalescing disabled. Populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with changed_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    task_counts.extend(stage.numTasks for stage in stages if stage)

"""Parquet table I/O: full overwrites, partition overwrites and idempotent batch appends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptide import files
from shoptide.session import new_work_dir

Schema = StructType | str


def read_table(
    spark: SparkSession,
    path: str,
    schema: Schema,
    partitions: Sequence[str] | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` from a table, optionally limited to the named ``partitions``.

    Missing tables and partitions are treated as empty.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.schema(schema)
    if partitions is None:
        paths = [path] if files.exists(spark, path) else []
    else:
        existing_names = set(files.list_names(spark, path))
        paths = [f"{path}/{name}" for name in partitions if name in existing_names]
        reader = reader.option("basePath", path)
    quoted_cols = ["`{}`".format(name.replace("`", "``")) for name in schema.names]
    return (
        reader.parquet(*paths).selectExpr(*quoted_cols)
        if paths
        else create_empty_df(spark, schema)
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def claim_table_path(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as a job-owned table that later runs may overwrite.

    A non-empty, unclaimed directory is rejected, so a mistyped path cannot destroy other data.
    """
    parent, _, name = path.rpartition("/")
    marker_path = f"{parent}/_{name}.claimed"
    if not files.exists(spark, marker_path):
        if files.list_names(spark, path):
            raise FileExistsError(f"{path} holds files that no job has written")
        files.write_text_if_absent(spark, marker_path, "")


def overwrite_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a job's table with ``rows`` and return the stored table."""
    claim_table_path(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the partitions present in ``rows``, leaving all others unchanged."""
    claim_table_path(rows.sparkSession, path)
    # Rebalance so that a small partition gets one file and a large one is split across tasks.
    writer = rows.hint("rebalance", partition_col).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_col
    ).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in shared storage to truncate lineage and survive executor loss."""
    path = f"{new_work_dir(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def publish(rows: DataFrame, path: str) -> files.StagingPath | None:
    """Atomically write ``rows`` to ``path``. Do nothing if the path already exists.

    Readers never see partial output and retries never modify it, so it is safe to read as a stream.
    """
    if files.exists(rows.sparkSession, path):
        return None
    staging = files.StagingPath(rows.sparkSession, path.rpartition("/")[0])
    rows.write.parquet(staging.path)
    staging.move_to(path)
    return staging


def publish_routed(
    rows: DataFrame, route: Column, paths: Mapping[str, str], scratch: str
) -> None:
    """In a single pass, :func:`publish` each row to the path mapped to its ``route`` value."""
    spark = rows.sparkSession
    staging = files.StagingPath(spark, scratch)
    rows.withColumn("route", route).write.partitionBy("route").parquet(staging.path)
    for value, path in paths.items():
        partition_path = f"{staging.path}/route={value}"
        if files.exists(spark, partition_path) and not files.exists(spark, path):
            files.move(spark, partition_path, path)
    staging.discard()


def get_next_batch_id(spark: SparkSession, table: str) -> int:
    """Return the next batch ID for a table with ``batch=<number>`` partitions."""
    return (
        max(files.list_numeric_suffixes(spark, table, prefix="batch="), default=-1) + 1
    )


def append_batch(rows: DataFrame, table: str, number: int | None = None) -> None:
    """Append ``rows`` as batch ``number`` (default: the next ID), with :func:`publish` semantics.

    Empty batches are skipped, except a table's first, so idle periods do not create empty files.
    """
    spark = rows.sparkSession
    path = (
        f"{table}/batch={get_next_batch_id(spark, table) if number is None else number}"
    )
    if files.exists(spark, path):
        return
    is_first_batch = not files.exists(spark, table)
    staging = files.StagingPath(spark, table)
    rows.write.parquet(staging.path)
    part_files = [
        name
        for name in files.list_names(spark, staging.path)
        if name.startswith("part-")
    ]
    # Spark writes an empty result as a single file.
    if len(part_files) == 1 and not is_first_batch:
        if read_table(spark, f"{staging.path}/{part_files[0]}", rows.schema).isEmpty():
            staging.discard()
            return
    staging.move_to(path)


def retract_rows(flagged_df: DataFrame, table: str) -> None:
    """Rewrite each ``batch`` partition in ``flagged_df`` without its ``is_retracted`` rows."""
    batches = flagged_df.groupBy("batch").agg({"is_retracted": "bool_and"}).collect()
    retained_df = flagged_df.filter("NOT is_retracted").drop("is_retracted")
    if not all(is_fully_retracted for _, is_fully_retracted in batches):
        replace_partitions(retained_df, table, "batch")
    for batch_id, is_fully_retracted in batches:
        if is_fully_retracted:
            retained_df.drop("batch").limit(0).write.parquet(
                f"{table}/batch={batch_id}", mode="overwrite"
            )

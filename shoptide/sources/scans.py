"""Batch and streaming readers for Parquet and text files."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptide import files


@dataclass(frozen=True)
class FileScanner:
    """Reads files in batch mode, or as a stream if ``streaming`` is set."""

    spark: SparkSession
    streaming: bool = False
    files_per_batch: int | None = None
    messages_per_batch: int | None = None

    def table(self, path: str, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from a Parquet file or directory."""
        # Streaming jobs partition their output by ``batch``. Declare that column explicitly,
        # because a stream may start before the first partition exists.
        df = self._load("parquet", path, f"{schema}, batch bigint")
        return df.selectExpr(*StructType.fromDDL(schema).names)

    def check(self, path: str, schema: str) -> None:
        """Raise if the table is missing columns in ``schema``, which Spark would read as nulls."""
        actual_columns = self.spark.read.parquet(path).columns
        if missing := [
            name
            for name in StructType.fromDDL(schema).names
            if name not in actual_columns
        ]:
            raise ValueError(f"{path} has no column {', '.join(missing)}")

    def text(self, path: str) -> DataFrame:
        """Read each ``line`` of a text file or directory, with its file split as ``chunk``."""
        chunk = struct(
            "_metadata.file_modification_time",
            "_metadata.file_path",
            "_metadata.file_block_start",
        )
        lines = self._load("text", path, "value string")
        return lines.select(chunk.alias("chunk"), col("value").alias("line"))

    def _load(self, file_format: str, path: str, schema: str) -> DataFrame:
        if not self.streaming:
            return self.spark.read.load(path, file_format, schema)
        reader = self.spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if files.is_file(self.spark, path):
            # The streaming file source needs a directory or glob, so turn the file name into a glob.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        return reader.load(path, file_format, schema)


def _with_line_numbers(
    chunked: DataFrame, partition_key: Column, first: int
) -> DataFrame:
    """Add a ``seq`` line number within each ``partition_key``, starting at ``first``.

    A single task reads each chunk in order, so its lines get consecutive row IDs. Converting those
    to line numbers only requires shuffling the chunk sizes.
    """
    lines = chunked.withColumn("row_id", monotonically_increasing_id())
    chunk_window = Window.partitionBy(partition_key).orderBy("chunk")
    preceding_line_count = F.sum("size").over(chunk_window) - col("size")
    offsets_df = (
        lines.groupBy("chunk")
        .agg(count("*").alias("size"), F.min("row_id").alias("first_id"))
        .select(
            "chunk", (preceding_line_count + first - col("first_id")).alias("shift")
        )
    )
    # Use a left join so the optimizer can eliminate it when ``seq`` is unused.
    return lines.join(offsets_df, "chunk", "left").withColumn(
        "seq", col("row_id") + col("shift")
    )


def number_lines(chunked: DataFrame, first: int = 0) -> DataFrame:
    """Assign ``seq`` to lines from :meth:`FileScanner.text`: oldest file first, in line order."""
    # A single window partition is intentional: it holds only one row per file split.
    return _with_line_numbers(chunked, col("size") > 0, first).select("seq", "line")


def assign_stable_line_ids(chunked: DataFrame) -> DataFrame:
    """Assign a deterministic ``seq`` by hashing each line's file path, line number and text."""
    line_id = xxhash64("chunk.file_path", "seq", "line").alias("seq")
    return _with_line_numbers(chunked, col("chunk.file_path"), 0).select(
        line_id, "line"
    )

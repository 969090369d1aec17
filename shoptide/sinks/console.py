"""Console sink for tailing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from shoptide.session import new_work_dir


def watch(
    spark: SparkSession,
    table: str,
    *,
    label: str = "",
    follow: bool = True,
    page: int = 50_000,
) -> None:
    """Print every row of a result table as a JSON line, optionally prefixed with ``label``.

    With ``follow``, keep printing new rows as they arrive. About ``page`` rows are fetched to the
    driver at a time. The table must have been written to at least once.
    """

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        json_col = to_json(struct("*"), {"ignoreNullFields": "false"})
        lines = batch_df.select(json_col)
        num_pages = -(-batch_df.count() // page)
        for (line,) in (
            lines.repartition(num_pages) if num_pages > 1 else lines
        ).toLocalIterator():
            print(f"{label}> {line}" if label else line)

    schema = spark.read.parquet(table).schema
    stream_df = (
        spark.readStream.schema(schema)
        .option("ignoreMissingFiles", True)
        .parquet(table)
    )
    trigger = {"processingTime": "1 second"} if follow else {"availableNow": True}
    writer = (
        stream_df.drop("batch").writeStream.foreachBatch(print_batch).trigger(**trigger)
    )
    writer.start(checkpointLocation=new_work_dir(spark, "watch")).awaitTermination()

"""Sink that writes ranking reports as both Parquet and plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoptide.sinks.tables import claim_table_path, overwrite_table


def overwrite_reports(reports: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``reports`` table and the ``text`` directory, sorting the text by window end."""
    stored_df = overwrite_table(reports, f"{output}/reports")
    claim_table_path(reports.sparkSession, f"{output}/text")
    stored_df.orderBy("window_end").select("report").write.mode("overwrite").text(
        f"{output}/text"
    )
    return stored_df

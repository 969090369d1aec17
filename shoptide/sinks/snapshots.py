"""Versioned snapshots of intermediate tables that are replaced at each step of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptide import files
from shoptide.sinks.tables import create_empty_df, publish, read_table


class SnapshotStore:
    """Immutable, versioned snapshots of a table under ``path``.

    A retried step needs both its input and output versions, so the latest two are retained.
    Older versions written by this instance are deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path
        self._written: list[files.StagingPath] = []

    def save(self, version: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as ``version`` unless it already exists, and return the stored snapshot."""
        path = f"{self._folder}/{version}"
        if published := publish(rows, path):
            self._written.append(published)
        self.discard(keep=2)
        return read_table(self._spark, path, rows.schema)

    def before(self, version: int, schema: StructType) -> DataFrame:
        """Return the latest snapshot before ``version``, or an empty DataFrame if there is none."""
        earlier_versions = [
            v
            for v in files.list_numeric_suffixes(self._spark, self._folder)
            if v < version
        ]
        if not earlier_versions:
            return create_empty_df(self._spark, schema)
        return read_table(
            self._spark, f"{self._folder}/{max(earlier_versions)}", schema
        )

    def discard(self, keep: int = 0) -> None:
        """Delete the snapshots written by this instance, except for the latest ``keep``."""
        while len(self._written) > keep:
            self._written.pop(0).discard()

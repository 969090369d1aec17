"""Upserts into plain Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptide import files
from shoptide.sinks.tables import (
    Schema,
    claim_table_path,
    publish,
    read_table,
    replace_partitions,
)

# Takes the existing rows of the affected partitions and their changes; returns the merged rows.
MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

_STAGED_PATH = "_merges/staged"
_APPLIED_PATH = "_merges/applied"


class MergedTable:
    """A table partitioned by a date or numeric column. Merges rewrite only affected partitions.

    Merged partitions are staged before the table is modified, and opening the table completes any
    merge that was interrupted after staging. No partition is ever lost, and each version is applied
    exactly once, even for additive merges. Only a single writer is supported.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str, schema: Schema):
        self._spark = spark
        self._path = path
        self._partition = partition
        self._schema = schema
        self._staged = f"{path}/{_STAGED_PATH}"
        self._applied = f"{path}/{_APPLIED_PATH}"
        self._receipt: files.StagingPath | None = None
        claim_table_path(spark, path)
        self._version = max(
            files.list_numeric_suffixes(spark, self._applied), default=-1
        )
        last_staged = max(files.list_numeric_suffixes(spark, self._staged), default=-1)
        if last_staged > self._version:
            self._apply(last_staged)

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions with the given values."""
        names = (
            None
            if partitions is None
            else [f"{self._partition}={value}" for value in partitions]
        )
        return read_table(self._spark, self._path, self._schema, names)

    def fill(self, rows: DataFrame, version: int = 0) -> None:
        """Perform the initial load, unless the table has already been written to."""
        if self._version >= 0:
            return
        if files.exists(self._spark, self._path):
            self._replace(rows, version)
            return
        # A new table is published atomically with its commit marker, so it needs no staged merge.
        staging = files.StagingPath(self._spark, self._path.rpartition("/")[0])
        rebalanced_df = rows.hint("rebalance", self._partition)
        rebalanced_df.write.partitionBy(self._partition).parquet(staging.path)
        files.write_text_if_absent(
            self._spark, f"{staging.path}/{_APPLIED_PATH}/{version}", ""
        )
        staging.move_to(self._path)
        self._version = version

    def merge(
        self, changes: DataFrame, combine: MergeFn, version: int | None = None
    ) -> list | None:
        """Apply ``changes``, by default as the next version.

        Returns the affected partition values in the form :meth:`read` accepts; None means all.
        """
        version = self._version + 1 if version is None else version
        if self._version < 0:
            self.fill(combine(self.read([]), changes), version)
            return None
        affected_partitions = [
            row[0] for row in changes.select(self._partition).distinct().collect()
        ]
        if affected_partitions and version > self._version:
            self._replace(combine(self.read(affected_partitions), changes), version)
        return affected_partitions

    def _replace(self, df: DataFrame, version: int) -> None:
        staging = publish(df, f"{self._staged}/{version}")
        self._apply(version)
        if staging:
            staging.discard()

    def _apply(self, version: int) -> None:
        staged_df = read_table(self._spark, f"{self._staged}/{version}", self._schema)
        replace_partitions(staged_df, self._path, self._partition)
        previous_marker = self._receipt
        self._receipt = files.write_text_if_absent(
            self._spark, f"{self._applied}/{version}", ""
        )
        self._version = version
        if previous_marker:
            previous_marker.discard()


def upsert_by(*keys: str) -> MergeFn:
    """Return a merge function that upserts rows by ``keys``, using null-safe equality."""

    def upsert(existing: DataFrame, changes: DataFrame) -> DataFrame:
        join_conditions = [existing[key].eqNullSafe(changes[key]) for key in keys]
        return existing.join(changes, join_conditions, "left_anti").unionByName(changes)

    return upsert

"""Skew-resistant window functions that spread hot keys across tasks.

A plain ``Window.partitionBy(key)`` sorts all rows of a hot key, such as a crawler or an attacked
account, in one task. This module detects such keys by sampling and splits each into slices of
consecutive rows. The function runs within each slice, and one summary row per slice carries state
across slice boundaries. Sampling affects only the partitioning, never the result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from shoptide.session import get_shuffle_partitions

# Keys with fewer rows than this setting are not worth splitting.
MIN_SLICE_ROWS_KEY = "spark.shoptide.smallestSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 5_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


def _sample_slice_boundaries(positions: DataFrame, num_slices: int) -> list[dict]:
    """Return ascending split boundaries for keys that exceed the target slice size.

    The sample size scales with ``num_slices``, not with the row count.
    """
    spark = positions.sparkSession
    row_count = positions.count()
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_KEY, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    rows_per_slice = max(min_slice_rows, row_count // num_slices)
    if row_count <= rows_per_slice:
        return []
    stride = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sorted_json = to_json(sort_array(collect_list("position")))
    sample = json.loads(
        positions.sample(stride / rows_per_slice, seed=0).agg(sorted_json).first()[0]
    )
    key_counts = Counter(position["key_hash"] for position in sample)
    return [
        boundary
        for boundary in sample[stride::stride]
        if key_counts[boundary["key_hash"]] > stride
    ]


def _with_slices(df: DataFrame, position: Column, boundaries: list[dict]) -> DataFrame:
    """Flag split keys with ``is_cut`` and assign their rows a ``slice`` index by binary search.

    The index is the number of boundaries at or before the row's position.
    """
    position_type = df.select(position).dtypes[0][1]
    sliced = df.withColumn("position", position.cast(position_type))
    boundary_array = sort_array(
        from_json(lit(json.dumps(boundaries)), f"array<{position_type}>")
    )
    is_split = col("position.key_hash").isin(
        list({boundary["key_hash"] for boundary in boundaries})
    )
    sliced = sliced.withColumns({"is_cut": is_split, "slice": when(is_split, 0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        probe_index = col("slice") + (1 << bit)
        reached_boundary = try_element_at(boundary_array, probe_index) <= col(
            "position"
        )
        sliced = sliced.withColumn(
            "slice", when(reached_boundary, probe_index).otherwise(col("slice"))
        )
    return sliced.drop("position")


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _add_carry(own: Column, passed: Column) -> Column:
    return own + coalesce(passed, lit(0))


@dataclass(frozen=True)
class OrderedWindow:
    """A per-key window in ascending ``order``. Each ``with_*`` method adds a column to ``rows``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    original: DataFrame

    @classmethod
    def by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        largest_share: float = 1,
    ) -> OrderedWindow:
        """Sample ``df`` and split its hot keys into slices.

        The ``order`` columns must be numeric or string and uniquely identify rows within a key. If
        ``keys`` is empty, all rows form one sequence. ``largest_share`` is a known upper bound on
        the fraction of rows in any one key; sampling is skipped if that fits in a single slice.
        """
        position = struct(xxhash64(lit(0), *keys).alias("key_hash"), *order)
        num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        positions = df.select(position.alias("position"))
        boundaries = (
            _sample_slice_boundaries(positions, num_slices)
            if largest_share * num_slices > 1
            else []
        )
        sliced = (
            _with_slices(df, position, boundaries)
            if boundaries
            else df.withColumn("slice", lit(0))
        )
        return cls(sliced, keys, order, original=sliced)

    @property
    def rows(self) -> DataFrame:
        """The input rows with the columns added so far."""
        return self.sliced.drop("slice", "is_cut")

    def with_previous(self, output_col: str, *columns: str) -> OrderedWindow:
        """Add a struct of ``columns`` from the previous row; null for a key's first row."""
        value = struct(*columns)
        last_values = self._summaries(max_by(value, struct(*self.order)), columns)
        return self._add(output_col, lag(value).over(self._in_slice), last_values)

    def with_next(self, output_col: str, *columns: str) -> OrderedWindow:
        """Add a struct of ``columns`` from the next row; null for a key's last row."""
        value = struct(*columns)
        first_values = self._summaries(min_by(value, struct(*self.order)), columns)
        return self._add(
            output_col, lead(value).over(self._in_slice), first_values, direction=desc
        )

    def with_latest(self, output_col: str, value: Column) -> OrderedWindow:
        """Add the last non-null ``value`` up to and including the current row (forward fill)."""
        running_window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        last_value = max_by(value, when(value.isNotNull(), struct(*self.order)))
        last_values = self._summaries(last_value, self.sliced.columns)
        return self._add(
            output_col, _last_non_null(value).over(running_window), last_values
        )

    def with_earlier_max(self, output_col: str, column: str) -> OrderedWindow:
        """Add the maximum of ``column`` over all preceding rows; null for a key's first row."""
        preceding_window = self._in_slice.rowsBetween(Window.unboundedPreceding, -1)
        max_values = self._summaries(F.max(column), [column])
        return self._add(
            output_col,
            F.max(column).over(preceding_window),
            max_values,
            F.max,
            greatest,
        )

    def with_number(self, output_col: str) -> OrderedWindow:
        """Add the 1-based row number within each key."""
        row_number = F.row_number().over(self._in_slice).cast("bigint")
        return self._add(
            output_col, row_number, self._summaries(count("*"), []), F.sum, _add_carry
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "slice").orderBy(*self.order)

    def _summaries(
        self, agg_expr: Column, input_cols: Sequence[str]
    ) -> DataFrame | None:
        """Aggregate each slice of the split keys, or return ``None`` if no key was split."""
        if "is_cut" not in self.original.columns:
            return None
        df = (
            self.original
            if set(input_cols) <= set(self.original.columns)
            else self.sliced
        )
        return (
            df.filter("is_cut")
            .groupBy(*self.keys, "slice")
            .agg(agg_expr.alias("summary"))
        )

    def _add(
        self,
        output_col: str,
        slice_expr: Column,
        summaries: DataFrame | None,
        cross_slice_agg: Callable[[Column], Column] = _last_non_null,
        combine: Callable[[Column, Column], Column] = coalesce,
        direction: Callable[[str], Column] = asc,
    ) -> OrderedWindow:
        """Add ``slice_expr``, combined with the summaries of preceding slices in ``direction``."""
        df = self.sliced.withColumn(output_col, slice_expr)
        if summaries is None:
            return replace(self, sliced=df)
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction("slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_id = struct(*self.keys, "slice")
        carry_values = summaries.select(
            slice_id.alias("receiver"),
            cross_slice_agg(col("summary")).over(preceding_window).alias("passed"),
        )
        # Always safe to broadcast: at most two slices per boundary, a few per shuffle partition.
        joined = df.join(broadcast(carry_values), slice_id == col("receiver"), "left")
        result = joined.withColumn(output_col, combine(col(output_col), col("passed")))
        return replace(self, sliced=result.drop("receiver", "passed"))

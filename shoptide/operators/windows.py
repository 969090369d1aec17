"""Sliding-window aggregation whose cost does not grow with the window overlap.

``F.window`` duplicates every row into each of its windows: 720 copies for a one-hour window with a
five-second slide. This module uses three compact intermediate representations instead:

panes
    Totals per key and short tumbling interval (Li et al., "No Pane, No Gain", 2005). They are
    pre-aggregated before the shuffle, so hot keys do not cause skew.
spans
    Panes annotated with the indices of the first and last window they contribute to.
stretches
    Runs of consecutive windows in which a key's total is constant, computed as a running sum over
    span starts and ends. Only these are expanded to one row per window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_seconds,
)

from shoptide.functions.times import Seconds, floor_div, floor_to
from shoptide.operators.ranking import top_k
from shoptide.session import get_shuffle_partitions

_BOUND_COLUMNS = ("first_window", "last_window")
_NON_EMPTY_PREDICATE = "first_window <= last_window"
_WINDOWS_PER_BLOCK = 4


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``size`` seconds. Window ``n`` starts ``n * slide`` seconds after the epoch."""

    size: Seconds
    slide: Seconds

    def __post_init__(self) -> None:
        if self.size <= 0 or self.slide <= 0:
            raise ValueError("window size and slide must be positive")

    @property
    def pane(self) -> Seconds:
        """The pane size: the longest tumbling interval that never crosses a window boundary."""
        return math.gcd(self.size, self.slide)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain any one timestamp."""
        return -(-self.size // self.slide)

    def last_ended(self, epoch_seconds: Column) -> Column:
        """Return the index of the last window that ends at or before ``epoch_seconds``."""
        return floor_div(epoch_seconds - self.size, self.slide)

    def pane_counts(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Count rows per key and pane as ``cnt``. ``epoch_s`` becomes the pane's start time."""
        pane_start = floor_to("epoch_s", self.pane).alias("epoch_s")
        return df.groupBy(*keys, pane_start).agg(count("*").alias("cnt"))

    def spans(self, panes: DataFrame) -> DataFrame:
        """Replace each pane's ``epoch_s`` with its ``first_window`` and ``last_window``."""
        bounds = {
            "first_window": self.last_ended(col("epoch_s")) + 1,
            "last_window": floor_div("epoch_s", self.slide),
        }
        return panes.withColumns(bounds).drop("epoch_s")

    @staticmethod
    def up_to(spans: DataFrame, window_index: Column) -> DataFrame:
        """Clip ``spans`` to the windows up to and including ``window_index``."""
        return spans.withColumn(
            "last_window", least("last_window", window_index)
        ).filter(_NON_EMPTY_PREDICATE)

    @staticmethod
    def after(spans: DataFrame, window_index: Column) -> DataFrame:
        """Clip ``spans`` to the windows after ``window_index``."""
        first_window = greatest("first_window", window_index + 1)
        return spans.withColumn("first_window", first_window).filter(
            _NON_EMPTY_PREDICATE
        )

    def stretches(self, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum the measures in ``spans`` per key, with one row per run of windows with equal totals.

        Runs are split at block boundaries, where a block is several window lengths long. A span
        overlaps at most two blocks, and each running sum is bounded regardless of history length.
        """
        measure_cols = [
            name for name in spans.columns if name not in (*keys, *_BOUND_COLUMNS)
        ]
        block_bits = (_WINDOWS_PER_BLOCK * self.overlap).bit_length()
        first_block, last_block = (
            f"shiftright({bound}, {block_bits})" for bound in _BOUND_COLUMNS
        )
        crosses_boundary = f"{last_block} > {first_block}"
        # Emit +1 at the span's start, +1 again if it enters a second block, and -1 after its end.
        deltas = spans.filter(_NON_EMPTY_PREDICATE).selectExpr(
            *keys,
            *measure_cols,
            f"""stack(3,
                {first_block}, first_window, 1,
                {last_block}, shiftleft({last_block}, {block_bits}), INT({crosses_boundary}),
                {last_block}, last_window + 1, -1
            ) AS (block, first_window, sign)""",
        )
        block_window = Window.partitionBy(*keys, "block").orderBy("first_window")
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        next_block_start = expr(f"shiftleft(block + 1, {block_bits})")
        next_change = coalesce(
            lead("first_window").over(block_window), next_block_start
        )
        # An explicit partition count stops AQE from coalescing partitions that are about to expand.
        totals = (
            deltas.filter("sign != 0")
            .repartition(get_shuffle_partitions(spans.sparkSession), *keys, "block")
            .select(
                *keys,
                "first_window",
                (next_change - 1).alias("last_window"),
                *[
                    expr(f"sum(sign * {name})").over(running_window).alias(name)
                    for name in measure_cols
                ],
            )
        )
        has_nonzero_total = " OR ".join(f"{name} != 0" for name in measure_cols)
        return totals.filter(f"{_NON_EMPTY_PREDICATE} AND ({has_nonzero_total})")

    def counts(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return per-key row counts (``cnt``) as stretches."""
        return self.stretches(self.spans(self.pane_counts(df, keys)), keys)

    def expand(self, stretches: DataFrame) -> DataFrame:
        """Explode each stretch into one row per window, with ``window_end`` as the first column."""
        value_cols = [name for name in stretches.columns if name not in _BOUND_COLUMNS]
        exploded = stretches.select(
            explode(sequence(*_BOUND_COLUMNS)).alias("number"), *value_cols
        )
        window_end = timestamp_seconds(col("number") * self.slide + self.size)
        return exploded.select(window_end.alias("window_end"), *value_cols)

    def leaders(
        self,
        stretches: DataFrame,
        key: str,
        top: int,
        groups: Sequence[str] = (),
        score: str = "cnt",
    ) -> DataFrame:
        """Return the ``top`` keys by ``score`` per window and group; ties go to the smaller key.

        A key outranked by ``top`` others throughout an interval cannot rank in any of its windows.
        Candidates are therefore pruned per aligned interval, so the long tail is never expanded.
        """
        value_cols = [
            name
            for name in stretches.columns
            if name not in (*groups, key, *_BOUND_COLUMNS)
        ]
        order = [desc(score), key]
        candidates = top_k(
            self._aligned_pieces(stretches), [*_BOUND_COLUMNS, *groups], order, top
        )
        ranked = top_k(
            self.expand(candidates.drop("rank")), ["window_end", *groups], order, top
        )
        return ranked.select("window_end", *groups, "rank", key, *value_cols)

    def _aligned_pieces(self, stretches: DataFrame) -> DataFrame:
        """Decompose each stretch into the fewest dyadic intervals.

        A dyadic interval has length ``2 ** n`` and starts at a multiple of that length. For each
        length, only the first and last interval inside the stretch can be needed, and only if they
        are not half of a longer interval that also fits.
        """
        value_cols = [name for name in stretches.columns if name not in _BOUND_COLUMNS]
        levels = list(range(self.overlap.bit_length()))
        per_level = stretches.withColumn("n", explode(lit(levels)))
        interval_bounds = per_level.selectExpr(
            *value_cols,
            "n",
            "shiftright(first_window - 1, n) + 1 AS first_piece",
            "shiftright(last_window + 1, n) - 1 AS last_piece",
        ).filter("first_piece <= last_piece")
        intervals = interval_bounds.selectExpr(
            *value_cols,
            "n",
            """stack(2,
                first_piece, first_piece % 2 != 0,
                last_piece, last_piece % 2 = 0
            ) AS (piece, is_needed)""",
        )
        return intervals.filter("is_needed").selectExpr(
            *value_cols,
            "shiftleft(piece, n) AS first_window",
            "shiftleft(piece + 1, n) - 1 AS last_window",
        )

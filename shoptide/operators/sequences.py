"""Pattern matching on per-key event sequences, with event time ``epoch_s`` and a ``seq`` number."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from shoptide.functions.times import Seconds, floor_div
from shoptide.operators.joins import lookup_join
from shoptide.operators.ordered import OrderedWindow
from shoptide.sinks.tables import materialize

ARRIVAL_ORDER = ("seq",)
EVENT_ORDER = ("epoch_s", "seq")


@dataclass(frozen=True, eq=False)
class FollowUpPattern:
    """A pattern where an ``opens`` event is followed by a ``closes`` event with the same key.

    The closing event must come later in event order and less than ``within`` seconds after the
    opening event. Other events may occur in between, and one closing event may match several
    opening events.
    """

    keys: Sequence[str]
    opens: Column
    closes: Column
    within: Seconds

    def __post_init__(self) -> None:
        if self.within <= 0:
            raise ValueError("the time allowed must be positive")

    def judge(self, events: DataFrame) -> DataFrame:
        """Return each opening event with a ``followed`` flag for whether it was closed in time.

        With time bucketed into blocks of ``within`` seconds, only the last closing event of the
        same block and the first of the next matter. Both are aggregates, which avoids sorting or
        pairwise comparison of a key's events.
        """
        position = struct(*EVENT_ORDER)
        bucketed_events = events.withColumn("block", floor_div("epoch_s", self.within))
        closing_bounds = (
            bucketed_events.filter(self.closes)
            .withColumn("blocks_back", explode(lit([0, 1])))
            .groupBy(*self.keys, (col("block") - col("blocks_back")).alias("block"))
            .agg(
                F.max(when(col("blocks_back") == 0, position)).alias("last_here"),
                F.min(when(col("blocks_back") == 1, col("epoch_s"))).alias(
                    "first_after"
                ),
            )
        )
        closed_in_next_block = col("first_after") - col("epoch_s") < self.within
        is_followed = coalesce(
            (col("last_here") > position) | closed_in_next_block, lit(False)
        )
        joined = lookup_join(
            bucketed_events.filter(self.opens), closing_bounds, [*self.keys, "block"]
        )
        return joined.select(*events.columns, is_followed.alias("followed"))


def match_one_to_one(
    events: DataFrame, keys: Sequence[str], side_col: str, tolerance: Seconds
) -> DataFrame:
    """Match events from two sides one-to-one per key, adding ``partner_seq`` (null if unmatched).

    Events are ordered by time; on ties, those where the boolean ``side_col`` is false come first.
    An event matches its immediate predecessor if that is on the opposite side, at most
    ``tolerance`` seconds older and still unmatched. Sides alternate along a chain of such
    neighbours, so events on the same side as the chain's first event match forwards and the rest
    match backwards, with no row-by-row iteration. ``is_last`` marks each key's final event.
    """

    def can_match(neighbour_col: str) -> Column:
        within_tolerance = (
            F.abs(col(f"{neighbour_col}.epoch_s") - col("epoch_s")) <= tolerance
        )
        return coalesce(
            within_tolerance & (col(f"{neighbour_col}.{side_col}") != col(side_col)),
            lit(False),
        )

    order = ["epoch_s", side_col, "seq"]
    with_neighbours = (
        OrderedWindow.by(events, keys, order)
        .with_previous("before", *order)
        .with_latest("leading_side", when(~can_match("before"), col(side_col)))
        .with_next("after", *order)
        .rows
    )
    partner_seq = when(col(side_col) != col("leading_side"), col("before.seq")).when(
        can_match("after"), col("after.seq")
    )
    return with_neighbours.select(
        *events.columns,
        partner_seq.alias("partner_seq"),
        col("after").isNull().alias("is_last"),
    )


def funnel(
    events: DataFrame,
    keys: Sequence[str],
    position: Column,
    steps: Mapping[str, Column],
) -> DataFrame:
    """Compute each key's progress through two or more ``steps``, each at or after the previous one.

    Returns one row per key that completed the first step, with its entry ``position`` in
    ``entered`` and a boolean per step. Greedily matching each step at its earliest position is
    optimal, so an intermediate step costs one aggregation and one join, and the last needs neither.
    """
    first_step, *middle_steps, last_step = steps
    progress = (
        events.filter(steps[first_step] | steps[last_step])
        .groupBy(*keys)
        .agg(
            F.min(when(steps[first_step], position)).alias(first_step),
            F.max(when(steps[last_step], position)).alias("last_chance"),
        )
        .filter(col(first_step).isNotNull())
    )
    previous_step = first_step
    for step in middle_steps:
        # Materialize because progress is read twice, which would double the plan at every step.
        progress = materialize(progress, "funnel")
        candidates = events.filter(steps[step]).select(*keys, position.alias(step))
        earliest_matches = (
            lookup_join(
                candidates, progress.select(*keys, previous_step), keys, "inner"
            )
            .filter(col(step) >= col(previous_step))
            .groupBy(*keys)
            .agg(F.min(step).alias(step))
        )
        progress = lookup_join(progress, earliest_matches, keys)
        previous_step = step
    is_complete = coalesce(col("last_chance") >= col(previous_step), lit(False))
    return progress.select(
        *keys,
        col(first_step).alias("entered"),
        *[col(step).isNotNull().alias(step) for step in (first_step, *middle_steps)],
        is_complete.alias(last_step),
    )

"""Burst detection: group matching events into fixed-length windows.

A matching event (*hit*) opens a burst, and a non-matching event (*miss*) within it cancels it.
Each burst's start depends on the previous one's, which would normally require a sequential scan of
all events for a key. It is computed in four levels instead:

1. Aggregate the events for each key and second into one summary row, called a *tally*.
2. Collect the tallies for each key and 15-minute *block* (at most 900) into one row.
3. Propagate the start of the open burst across the blocks of each day (at most 96).
4. Reduce each day to a few numbers and propagate the start across days in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
)

from shoptide.functions.times import DAY, MINUTE, Seconds, floor_to
from shoptide.operators.joins import lookup_join

_BLOCK_SECONDS = 15 * MINUTE
_NO_BURST = "CAST(NULL AS BIGINT)"


def aggregate_by_second(
    events_df: DataFrame, keys: Sequence[str], is_hit: Column
) -> DataFrame:
    """Aggregate events into one tally per key and second for burst detection.

    A miss cancels earlier hits, so each tally records ``has_miss`` and counts only the ``hits``
    after the second's last miss, starting at ``first_seq``. ``last_s`` is their timestamp.
    """
    group_cols = [*keys, "epoch_s"]
    flagged_df = events_df.select(
        *group_cols, "seq", coalesce(is_hit, lit(False)).alias("is_hit")
    )
    misses_df = (
        flagged_df.filter("NOT is_hit")
        .groupBy(*group_cols)
        .agg(F.max("seq").alias("last_miss"))
    )
    valid_hits_df = lookup_join(
        flagged_df.filter("is_hit"), misses_df, group_cols
    ).filter("last_miss IS NULL OR seq > last_miss")
    return (
        valid_hits_df.unionByName(misses_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.max("last_miss").isNotNull().alias("has_miss"),
            count("seq").alias("hits"),
            F.min("seq").alias("first_seq"),
        )
        .withColumn("last_s", col("epoch_s"))
    )


def _ends_burst_sql(tally: str, start: str, duration: Seconds) -> str:
    """Build a SQL predicate that is true if ``tally`` cannot extend the burst begun at ``start``."""
    return f"({tally}.has_miss OR {start} IS NULL OR {tally}.epoch_s > {start} + {duration})"


def _next_burst_start_sql(tally: str, start: str, duration: Seconds) -> str:
    """Build SQL for the start of the open burst after processing ``tally``."""
    new_start_sql = f"IF({tally}.hits > 0, {tally}.epoch_s, NULL)"
    return f"IF({_ends_burst_sql(tally, start, duration)}, {new_start_sql}, {start})"


def _apply_segment_sql(outcomes: str, start: str, duration: Seconds) -> str:
    """Build SQL that advances the open burst's ``start`` through a segment with ``outcomes``."""
    closing_outcomes_sql = (
        f"filter({outcomes}, head -> {_ends_burst_sql('head', start, duration)})"
    )
    return f"concat({closing_outcomes_sql}.final_start, array({start}))[0]"


def _fold_segments_sql(segments: str, start: str, duration: Seconds) -> str:
    """Build SQL that folds :func:`_apply_segment_sql` over the outcomes of consecutive segments."""
    step_sql = _apply_segment_sql("stretch", "open", duration)
    return f"aggregate({segments}, {start}, (open, stretch) -> {step_sql})"


def _find_overnight_bursts(
    blocks_df: DataFrame, keys: Sequence[str], duration: Seconds
) -> DataFrame:
    """Return ``overnight``, the start of a burst that may carry into the ``day``, for each key."""
    days_df = (
        blocks_df.filter("outcomes IS NOT NULL")
        .groupBy(*keys, "day")
        .agg(
            expr("sort_array(collect_list(struct(block, outcomes))).outcomes AS parts"),
            expr(f"bool_or({_near_boundary_sql('day', DAY, duration)}) AS matters"),
        )
    )
    outcomes_sql = f"""
        slice(flatten(transform(slice(parts, 1, {duration + 1}), (part, index) ->
            transform(part, own -> struct(
                own.epoch_s AS epoch_s,
                own.has_miss AS has_miss,
                {_fold_segments_sql("slice(parts, index + 2, size(parts))", "own.final_start", duration)}
                    AS final_start
            ))
        )), 1, {duration + 1})"""
    sorted_days = expr(
        f"sort_array(collect_list(struct(day, {outcomes_sql} AS outcomes))) AS days"
    )
    step_sql = _apply_segment_sql("next.outcomes", "element_at(starts, -1)", duration)
    starts_sql = f"aggregate(days, array({_NO_BURST}), (starts, next) -> array_append(starts, {step_sql}))"
    histories_df = days_df.filter("matters").groupBy(*keys).agg(sorted_days)
    return histories_df.selectExpr(
        *keys, f"inline(arrays_zip(days.day, {starts_sql})) AS (day, overnight)"
    ).filter(f"overnight + {duration} >= day")


def _near_boundary_sql(start: str, length: Seconds, margin: Seconds) -> str:
    return f"(first_s - {margin} < {start} OR last_s + {margin} >= {start} + {length})"


def _with_inherited_burst_start(
    blocks_df: DataFrame, keys: Sequence[str], duration: Seconds
) -> DataFrame:
    """Add ``inherited``, the start of a burst that may carry over from an earlier block.

    An inherited burst covers at most ``duration`` tallies. For each tally that could be the first
    one outside it, the block precomputes which burst would be open at the end of the block.
    """
    outcomes_sql = f"""
        transform(slice(tallies, 1, {duration + 1}), (head, skipped) -> struct(
            head.epoch_s AS epoch_s,
            head.has_miss AS has_miss,
            aggregate(
                slice(tallies, skipped + 1, size(tallies)),
                {_NO_BURST},
                (start, tally) -> {_next_burst_start_sql("tally", "start", duration)}
            ) AS final_start
        ))"""
    time_bounds = {
        "first_s": "tallies[0].epoch_s",
        "last_s": "element_at(tallies, -1).epoch_s",
    }
    is_near_boundary = _near_boundary_sql("block", _BLOCK_SECONDS, duration)
    outcomes_df = (
        blocks_df.withColumns({name: expr(sql) for name, sql in time_bounds.items()})
        .filter(f"{is_near_boundary} OR array_max(tallies.hits) > 0")
        .withColumn("outcomes", expr(f"IF({is_near_boundary}, {outcomes_sql}, NULL)"))
    )
    prior_blocks_window = (
        Window.partitionBy(*keys, "day")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited_sql = _fold_segments_sql("earlier_outcomes", "overnight", duration)
    windowed_df = outcomes_df.withColumn(
        "earlier_outcomes", collect_list("outcomes").over(prior_blocks_window)
    )
    return lookup_join(
        windowed_df, _find_overnight_bursts(outcomes_df, keys, duration), [*keys, "day"]
    ).selectExpr(*blocks_df.columns, f"{inherited_sql} AS inherited")


def detect_bursts(
    tallies_df: DataFrame, keys: Sequence[str], duration: Seconds
) -> DataFrame:
    """Merge per-second tallies into bursts, dropping those cancelled by a miss.

    A burst covers its start and the next ``duration`` seconds. Each is returned as a tally at its
    start time, so a burst that is still open can be passed back in with later tallies.
    """
    tally = struct("epoch_s", "has_miss", "hits", "first_seq", "last_s")
    sorted_tallies = sort_array(collect_list(tally)).alias("tallies")
    # A key has at most one tally per second, so one shuffle by day covers all but the last level.
    partitioned_df = tallies_df.withColumn("day", floor_to("epoch_s", DAY)).repartition(
        *keys, "day"
    )
    blocks_df = partitioned_df.groupBy(
        *keys, "day", floor_to("epoch_s", _BLOCK_SECONDS).alias("block")
    ).agg(sorted_tallies)
    burst_starts = expr(
        f"""
        aggregate(tallies, array(inherited), (starts, tally) ->
            concat(starts, array({_next_burst_start_sql("tally", "element_at(starts, -1)", duration)})))"""
    )
    assigned_df = (
        _with_inherited_burst_start(blocks_df, keys, duration)
        .withColumn("starts", burst_starts)
        .selectExpr(*keys, "starts", "posexplode(tallies) AS (index, tally)")
    )
    # Attribute a tally's hits to the burst open after it, and its miss to the one open before it.
    updates_df = assigned_df.selectExpr(
        *keys,
        f"""stack(2,
            starts[index + 1], false, tally,
            starts[index], tally.has_miss AND tally.epoch_s <= starts[index] + {duration}, NULL
        ) AS (epoch_s, cancels, added)""",
    ).filter("epoch_s IS NOT NULL AND (cancels OR added IS NOT NULL)")
    bursts_df = updates_df.groupBy(*keys, "epoch_s").agg(
        bool_or("cancels").alias("has_miss"),
        F.sum("added.hits").alias("hits"),
        min_by("added.first_seq", "added.epoch_s").alias("first_seq"),
        F.max("added.last_s").alias("last_s"),
    )
    return bursts_df.filter("NOT has_miss")

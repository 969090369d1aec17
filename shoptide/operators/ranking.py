"""Per-group top-k ranking and text leaderboard reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from shoptide.functions.times import format_utc_timestamp
from shoptide.session import get_shuffle_partitions

# Prefix for the window end timestamp on the first line of a report.
_REPORT_HEADING = "时间："


def top_k(
    df: DataFrame, groups: Sequence[Column | str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order``, with a 1-based ``rank`` column.

    Spark pushes the limit below the shuffle, so each task emits only ``k`` rows of a skewed group.
    If ``k`` exceeds the threshold for that optimization, a salted first pass is used instead.
    """
    if k < 0:
        raise ValueError("the number of rows to keep cannot be negative")

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))
        df = rank_and_limit(df, [*groups, salt]).drop("rank")
    return rank_and_limit(df, groups)


def format_leaderboard_report(
    ranking: DataFrame, entry: Column, separator: str
) -> DataFrame:
    """Format a top-k ranking as text per window: end time, an ``entry`` per rank, ``separator``."""
    entries = array_sort(collect_list(struct("rank", entry.alias("text"))))["text"]
    heading = concat(lit(_REPORT_HEADING), format_utc_timestamp("window_end"))
    report = concat_ws("\n", heading, entries, lit(separator))
    return ranking.groupBy("window_end").agg(report.alias("report"))

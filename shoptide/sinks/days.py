"""Tables partitioned by ``day``, with support for backfilling a date range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shoptide import files
from shoptide.functions.times import DAY, TICKS_PER_SECOND, Seconds
from shoptide.sinks.tables import (
    claim_table_path,
    materialize,
    read_table,
    replace_partitions,
)

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range, ``utc_offset`` seconds ahead of UTC. None means unbounded."""

    first: date | None = None
    last: date | None = None
    utc_offset: Seconds = 0

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError("the first day lies after the last")

    def __contains__(self, day: date) -> bool:
        return (self.first or day) <= day <= (self.last or day)

    def holds(self, time_column: str, lead_in: Seconds = 0) -> Column:
        """Build a pushdown-friendly filter for times in the range or up to ``lead_in`` before it."""
        event_time = col(time_column)
        ticks_per_second = TICKS_PER_SECOND[time_column]
        condition = lit(True)
        if self.first:
            condition &= (
                event_time >= (self._start_of(self.first) - lead_in) * ticks_per_second
            )
        if self.last:
            condition &= (
                event_time < (self._start_of(self.last) + DAY) * ticks_per_second
            )
        return condition

    def _start_of(self, day: date) -> int:
        return (day - _EPOCH).days * DAY - self.utc_offset


def overwrite_day_partitions(
    df: DataFrame, path: str, day_range: DayRange
) -> DataFrame:
    """Overwrite the recomputed day partitions and return the whole table.

    If ``day_range`` has no bounds, only the days present in ``df`` are overwritten. Otherwise every
    day in the range is overwritten, so a partition that no longer has any rows is truncated.
    """
    spark = df.sparkSession
    claim_table_path(spark, path)
    if day_range.first or day_range.last:
        in_range = col("day").between(
            day_range.first or col("day"), day_range.last or col("day")
        )
        df = materialize(df.filter(in_range), "days")
        days_with_data = {row.day for row in df.select("day").distinct().collect()}
        partition_dirs = [
            name for name in files.list_names(spark, path) if name.startswith("day=")
        ]
        for day in (
            date.fromisoformat(name.removeprefix("day=")) for name in partition_dirs
        ):
            if day in day_range and day not in days_with_data:
                df.drop("day").limit(0).write.parquet(
                    f"{path}/day={day}", mode="overwrite"
                )
    replace_partitions(df, path, "day")
    return read_table(spark, path, df.schema)

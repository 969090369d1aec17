"""Tables stored as change logs, so that write cost is proportional to the size of the change."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptide import files
from shoptide.sinks.tables import publish, read_table

# Reduces changes to a smaller equivalent set, such as the latest change per key.
CompactFn = Callable[[DataFrame], DataFrame]

_SEGMENT_PATTERN = re.compile(r"(\d+)-(\d+)")
_MIN_SEGMENTS_TO_COMPACT = 8


class ChangeLog:
    """Versioned changes in immutable Parquet segments, each a directory named ``<first>-<last>``.

    Compaction merges recent segments into one, and includes an older segment only once the newer
    ones together are at least as large. This keeps the segment count low and write amplification
    logarithmic. Superseded segments are deleted if this instance wrote them, and otherwise ignored.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._folder = path
        self._schema = schema
        self._written: dict[str, files.StagingPath | None] = {}

    @property
    def next_version(self) -> int:
        """The version after the latest stored one, or 0 if the log is empty."""
        return max((last for _, last in self._segments().values()), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read all changes, or only those with a version below ``before``."""
        return read_table(
            self._spark, self._folder, self._schema, list(self._segments(before))
        )

    def append(self, changes: DataFrame, version: int) -> None:
        """Write ``changes`` as ``version``, unless that segment already exists."""
        self._write(changes, version, version)

    def compact(self, compact_fn: CompactFn, before: int | None = None) -> None:
        """Merge recent segments visible to :meth:`read`, once enough have accumulated."""
        segments = self._segments(before)
        names = list(segments)
        if len(names) < _MIN_SEGMENTS_TO_COMPACT:
            return
        sizes = [
            files.get_size_bytes(self._spark, f"{self._folder}/{name}")
            for name in names
        ]
        for start in range(len(names) - _MIN_SEGMENTS_TO_COMPACT + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                df = read_table(self._spark, self._folder, self._schema, names[start:])
                first = segments[names[start]][0]
                last = segments[names[-1]][1]
                self._write(compact_fn(df).hint("rebalance"), first, last)
                for name in names[start:]:
                    if superseded := self._written.pop(name, None):
                        superseded.discard()
                return

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        name = f"{first}-{last}"
        self._written[name] = publish(
            df.select(*self._schema.names), f"{self._folder}/{name}"
        )

    def _segments(self, before: int | None = None) -> dict[str, tuple[int, int]]:
        """Return the version range of each segment that has not been superseded, oldest first."""
        matches = filter(
            None,
            map(
                _SEGMENT_PATTERN.fullmatch, files.list_names(self._spark, self._folder)
            ),
        )
        ranges = [(int(match[1]), int(match[2])) for match in matches]
        active_segments, max_version = {}, -1
        for first, last in sorted(ranges, key=lambda bounds: (bounds[0], -bounds[1])):
            if last > max_version and (before is None or last < before):
                active_segments[f"{first}-{last}"], max_version = (first, last), last
        return active_segments

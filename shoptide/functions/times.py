"""Event-time arithmetic.

Times are kept as integer Unix seconds until results are written, so window and day boundaries do
not depend on the session time zone.
"""

from __future__ import annotations

import re
from typing import Annotated

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    format_string,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

Seconds = Annotated[int, "duration"]

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The shop's business day is the calendar day in UTC+8.
SHOP_UTC_OFFSET = 8 * HOUR

# 9999-12-31 23:59:59 UTC, the latest valid timestamp in a feed.
MAX_EPOCH_SECONDS = 253_402_300_799

# Streaming jobs distinguish event times up to this far from the epoch (over 60,000 years).
CLOCK_RANGE = 2 * 10**12
# Spark treats event times at or before the epoch as late, so streams shift them forward this much.
CLOCK_SHIFT = CLOCK_RANGE + DAY

TICKS_PER_SECOND = {"epoch_s": 1, "epoch_ms": 1000}

_SECONDS_PER_UNIT = {"": 1, "s": 1, "m": MINUTE, "h": HOUR, "d": DAY}


def parse_duration(text: str) -> Seconds:
    """Parse a duration such as ``90``, ``61s``, ``5m``, ``8h`` or ``1d`` into seconds."""
    match = re.fullmatch(r"([+-]?\d+)([smhd]?)", text.strip())
    if match is None:
        raise ValueError(f"not a duration: {text!r}")
    return int(match[1]) * _SECONDS_PER_UNIT[match[2]]


def is_valid_time(time_column: str) -> Column:
    """Check that ``epoch_s`` or ``epoch_ms`` is in the years 1970 to 9999. Never returns null."""
    limit = (MAX_EPOCH_SECONDS + 1) * TICKS_PER_SECOND[time_column]
    return expr(f"({time_column} >= 0 AND {time_column} < {limit}) IS TRUE")


def floor_to(value: Column | str, step: int, offset: int = 0) -> Column:
    """Round ``value`` down so that ``value + offset`` is a multiple of ``step``."""
    value = col(value) if isinstance(value, str) else value
    if step == 1:
        return value
    return value - pmod(value + offset if offset else value, lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", floor_to(value, divisor), lit(divisor))


def window_end(size: Seconds, seconds: Column | str = "epoch_s") -> Column:
    """Return the end of the tumbling window containing ``seconds``, aliased as ``window_end``."""
    return timestamp_seconds(floor_to(seconds, size) + size).alias("window_end")


def epoch_to_date(seconds: Column | str = "epoch_s", utc_offset: Seconds = 0) -> Column:
    """Convert epoch seconds to the date at ``utc_offset`` ahead of UTC, aliased as ``day``."""
    seconds = col(seconds) if isinstance(seconds, str) else seconds
    return date_from_unix_date(floor_div(seconds + utc_offset, DAY).cast("int")).alias(
        "day"
    )


def format_utc_timestamp(timestamp_column: str) -> Column:
    """Format a timestamp column as a UTC string, such as ``2025-03-11 04:05:00.0``."""
    seconds = unix_seconds(timestamp_column)
    seconds_of_day = pmod(seconds, lit(DAY))
    return format_string(
        "%s %02d:%02d:%02d.0",
        epoch_to_date(seconds).cast("string"),
        floor_div(seconds_of_day, HOUR),
        floor_div(seconds_of_day % HOUR, MINUTE),
        seconds_of_day % MINUTE,
    )

"""Run options for streaming jobs: triggers, rate limits and stop conditions."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, get_args

from shoptide.functions.times import DAY, HOUR, Seconds

StopCondition = Literal["stopped", "caught_up", "closed"]
StartingOffsets = Literal["latest", "earliest"]

# Default watermark delay for jobs that emit results only after the watermark passes.
SHORT_WAIT_SECONDS = 5
# Default watermark delay for jobs that emit immediately, where a longer delay only grows state.
LONG_WAIT_SECONDS = 6 * HOUR


@dataclass(frozen=True)
class Pace:
    """Options for one run of a streaming job. They may change between runs.

    until
        ``stopped`` runs indefinitely. ``caught_up`` processes the available input and leaves open
        windows and deadlines for the next run. ``closed`` marks the input as complete and finalizes
        all results; the job accepts no further events after that.
    refresh
        Trigger interval in seconds when running indefinitely.
    files_per_batch, messages_per_batch
        Maximum number of files or Kafka messages per micro-batch. Without a limit, the backlog is
        processed in one batch, so none of it counts as late, regardless of storage order.
    start
        Starting offsets for a topic on the first run. Later runs resume from the saved offsets.
    most_ahead
        Quarantine events more than this many seconds ahead of the wall clock.
    longest_gap
        Quarantine events more than this many seconds ahead of the rest of their feed. A single
        outlier would otherwise advance the watermark and make all subsequent events late.
    """

    until: StopCondition = "caught_up"
    refresh: Seconds = 1
    files_per_batch: int | None = None
    messages_per_batch: int | None = None
    start: StartingOffsets = "latest"
    most_ahead: Seconds | None = None
    longest_gap: Seconds = 7 * DAY

    def __post_init__(self) -> None:
        if self.longest_gap <= 0:
            raise ValueError("the longest gap must be positive")
        for value, choices in (
            (self.until, get_args(StopCondition)),
            (self.start, get_args(StartingOffsets)),
        ):
            if value not in choices:
                raise ValueError(f"{value!r} is not one of {', '.join(choices)}")

    @property
    def is_last_batch(self) -> bool:
        """Whether all remaining input is processed in one micro-batch, after which the job closes."""
        return self.until == "closed" and not (
            self.files_per_batch or self.messages_per_batch
        )


UNTIL_CAUGHT_UP = Pace("caught_up")
UNTIL_CLOSED = Pace("closed")

"""The time-based train/test split for queries that train a model."""

from datetime import UTC, datetime

# Models are trained on events before this Unix timestamp (seconds) and evaluated on the rest.
CUTOFF = int(datetime(2025, 3, 12, 16, tzinfo=UTC).timestamp())

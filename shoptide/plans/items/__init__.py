"""Item leaderboards and trends based on view counts."""

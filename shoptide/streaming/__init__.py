"""Shared infrastructure for streaming jobs: lifecycle, stateful steps and exactly-once output."""

"""Sinks for job results, with writes that are safe to retry."""

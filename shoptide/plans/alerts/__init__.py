"""Alerts from several domains, combined for downstream consumers."""

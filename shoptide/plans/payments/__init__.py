"""Reconciliation of the shop's payments against payment provider receipts."""

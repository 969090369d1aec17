"""Schemas, raw formats and source readers for the shop's event feeds."""

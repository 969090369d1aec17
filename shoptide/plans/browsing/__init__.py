"""Clickstream analytics: sessions, carts, purchases and item-to-item transitions."""

"""Leaderboards of the most requested URLs and pages, built from web server logs."""

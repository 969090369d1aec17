"""Performance metrics for the app's promotion channels."""

"""Event ingestion and publishing: raw lines to typed tables, topics and late-event auditing."""

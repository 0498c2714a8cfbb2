"""Data sinks: Parquet tables with atomic commits, append-only logs and database tables."""

"""Data sources: Parquet extracts, relational databases and file feeds."""

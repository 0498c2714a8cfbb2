"""Data quality audits for missing, orphaned, inconsistent and stale source data."""

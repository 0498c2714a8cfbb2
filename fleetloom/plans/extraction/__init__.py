"""Staged, incremental and table-to-table extraction from the operational systems."""

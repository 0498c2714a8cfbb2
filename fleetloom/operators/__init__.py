"""Domain-agnostic DataFrame operators: joins, cleaning, ordered scans and graph algorithms."""

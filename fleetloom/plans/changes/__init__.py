"""Vehicle change data capture (CDC): merge the change feed and derive change history."""

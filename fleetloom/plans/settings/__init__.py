"""Device settings version history and threshold extraction."""

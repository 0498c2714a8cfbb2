"""Application exceptions raised by jobs, as distinct from Spark's own errors."""


class FleetloomError(Exception):
    """Base exception that lets a scheduler distinguish invalid input from a crash."""


class SourceError(FleetloomError):
    """A source table is missing or cannot be read as requested."""


class MissingColumnError(FleetloomError):
    """A table is missing a required column."""


class SinkError(FleetloomError):
    """A target is missing, or a load could not be published."""


class RefreshBlockedError(FleetloomError):
    """A preflight check failed, so nothing was written."""


class ConfigError(FleetloomError):
    """A deployment file or session setting is missing or malformed."""

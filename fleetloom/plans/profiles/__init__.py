"""The vehicle profile: a cleaned, denormalized table joined from nine operational sources."""

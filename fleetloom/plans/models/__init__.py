"""Models that impute missing vehicle data, score risk and segment clients."""

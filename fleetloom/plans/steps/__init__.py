"""Individual refresh steps, run in isolation against a source to debug unexpected profile values."""

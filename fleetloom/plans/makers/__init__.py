"""Map manufacturer names to canonical makers and maintain the mapping rules."""

"""Fuel sensor calibration jobs covering tanks, curves and data types."""

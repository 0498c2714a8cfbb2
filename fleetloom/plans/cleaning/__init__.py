"""Cleaning of the vehicle table, with an audit of the values each step changed or rejected."""

"""Duplicate detection for vehicle and client records."""

"""Batch jobs, organized into one package per domain.

In each package, ``queries`` provides entry points that take a SparkSession and an extract directory,
and ``sql`` provides equivalent DuckDB queries that the tests use as a reference. The remaining modules
implement the transformations; they take DataFrames and parameters and are independent of the data source.
"""

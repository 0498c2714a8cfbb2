"""Predefined queries that run duplicate detection on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.plans.duplicates.matching import (
    cluster_by_identifiers,
    merge_duplicate_plates,
    find_similar_clients,
)
from fleetloom.sources.catalog import read_extract


def duplicate_vehicle_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the golden record for each plate shared by multiple vehicle records."""
    return merge_duplicate_plates(read_extract(spark, data_dir, "entities"))


def vehicle_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vehicle record to a cluster of records that describe the same physical vehicle."""
    return cluster_by_identifiers(read_extract(spark, data_dir, "entities"))


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of client accounts that are likely duplicates."""
    return find_similar_clients(read_extract(spark, data_dir, "client_details"))

"""Entry points that run the audits on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.operators.cleaning import normalize_nulls
from fleetloom.plans.audits import columns, links, timelines
from fleetloom.plans.audits.sampling import stratified_sample
from fleetloom.plans.defaults import PROFILE_CONFIG, RUN_INTERVAL
from fleetloom.plans.profiles.layout import SOURCE_NAMES
from fleetloom.sources.catalog import read_extract, read_extracts


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, null-like and distinct values in every column of the nine source tables."""
    return columns.profile_columns(read_extracts(spark, data_dir, SOURCE_NAMES))


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return join key values that account for at least 1% of their table's rows."""
    table_names = ["vehicle_algo_details", "entities", "fuel_calibration_detail"]
    return columns.find_hot_join_keys(read_extracts(spark, data_dir, table_names))


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, orphaned and ambiguous references for each source foreign key."""
    return links.audit_foreign_keys(read_extracts(spark, data_dir, SOURCE_NAMES))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles that do not produce exactly one valid profile row, with match counts for each join."""
    table_names = [
        "entities",
        "client_details",
        "fuel_calibration_detail",
        "device_details",
    ]
    return links.profile_fanout(read_extracts(spark, data_dir, table_names))


def ownership_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assets whose owner account differs from their vehicle's."""
    table_names = [
        "entities",
        "sim_details",
        "device_details",
        "fuel_calibration_detail",
    ]
    return links.ownership_mismatches(read_extracts(spark, data_dir, table_names))


def vehicle_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with inconsistent lifecycle timestamps."""
    return timelines.lifecycle_violations(read_extract(spark, data_dir, "entities"))


def shared_device_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices assigned to multiple vehicles at the same time."""
    return timelines.device_overlaps(read_extract(spark, data_dir, "entities"))


def refresh_staleness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed profile refresh runs and the maximum update lag for each run."""
    checkpoints = read_extract(spark, data_dir, "etl_checkpoints")
    vehicles = read_extract(spark, data_dir, "entities")
    return timelines.refresh_staleness(
        checkpoints, vehicles, PROFILE_CONFIG.job_name, RUN_INTERVAL
    )


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of vehicles, stratified by vehicle type and status."""
    vehicles = normalize_nulls(
        read_extract(spark, data_dir, "entities").select(
            "entity_id", "vehicle_type", "status"
        )
    )
    return stratified_sample(
        vehicles, "entity_id", ["vehicle_type", "status"], one_in=50
    )

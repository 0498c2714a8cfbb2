"""Predefined queries that run the change feed jobs on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.operators.columns import with_null_count
from fleetloom.plans.changes.history import (
    audit_deliveries,
    count_statuses_by_run,
    build_version_history,
)
from fleetloom.plans.changes.merge import VehicleStore, diff_after_changes
from fleetloom.plans.defaults import create_scratch_table
from fleetloom.sources.catalog import read_extract


def entity_change_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the vehicles, merge the change feed in delivery order, and read back the result."""
    vehicles, changes = _read_vehicles_and_changes(spark, data_dir)
    store = VehicleStore(create_scratch_table(spark, "vehicles"))
    store.reset(vehicles)
    store.merge_backlog(changes, batches=2)
    return with_null_count(store.read()).select(
        "entity_id",
        "vehicle_number",
        "updated_at",
        "activated_at",
        "deactivated_at",
        "status",
        "client_login_id",
        "device_unique_id_fk",
        "sim_id",
        "odometer_distance",
        "maker_description",
        "sitedetails",
        "null_count",
    )


def entity_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles that differ from the snapshot once the whole change feed is applied."""
    return diff_after_changes(*_read_vehicles_and_changes(spark, data_dir))


def vehicle_assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each vehicle's client, device, SIM and status, and read them back."""
    history = create_scratch_table(spark, "assignments")
    history.replace(build_version_history(*_read_vehicles_and_changes(spark, data_dir)))
    return history.read()


def late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivery of the change feed for duplicate, late and out-of-order changes."""
    return audit_deliveries(read_extract(spark, data_dir, "entity_changes"))


def fleet_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the status counts as of each past run."""
    return count_statuses_by_run(*_read_vehicles_and_changes(spark, data_dir))


def _read_vehicles_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_extract(spark, data_dir, "entities"), read_extract(
        spark, data_dir, "entity_changes"
    )

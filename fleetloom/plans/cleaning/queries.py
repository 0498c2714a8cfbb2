"""Predefined queries that run the cleaning jobs on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.config import LOCAL_TIMEZONE
from fleetloom.plans.cleaning import values
from fleetloom.plans.defaults import create_scratch_table
from fleetloom.sources.catalog import read_extract

VEHICLE_EPOCH_COLUMNS = (
    "created_at",
    "updated_at",
    "activated_at",
    "deactivated_at",
    "invoice_date",
)
VEHICLE_INTEGER_COLUMNS = ("manufacturing_year", "no_of_wheels", "unladen_weight")


def entity_null_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with null-like values replaced by null. Use ``values.scrub_with_audit`` to get all columns."""
    return values.scrub_with_audit(read_extract(spark, data_dir, "entities")).select(
        "entity_id",
        "vehicle_number",
        "engine_number",
        "status",
        "device_unique_id_fk",
        "manufacturing_year",
        "fuel_tank_capacity",
        "registration_date",
        "maker_description",
        "insurance_upto",
        "sitedetails",
        "scrubbed_columns",
        "null_count",
    )


def entity_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's lifecycle timestamps in Indian local time."""
    vehicles = read_extract(spark, data_dir, "entities").select(
        "entity_id", *VEHICLE_EPOCH_COLUMNS
    )
    return values.localize_epochs(vehicles, VEHICLE_EPOCH_COLUMNS, LOCAL_TIMEZONE)


def registration_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each vehicle's registration date into a timestamp and report the parse outcome."""
    parsed = values.parse_dates(
        read_extract(spark, data_dir, "entities"),
        "registration_date",
        into="registered_at",
    )
    return parsed.select("entity_id", "registered_at", "outcome")


def whole_number_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the vehicles into a typed table and a quarantine table, and return each row's validation result."""
    accepted = create_scratch_table(spark, "accepted")
    quarantine = create_scratch_table(spark, "quarantine")
    values.validate_and_load_integers(
        read_extract(spark, data_dir, "entities"),
        VEHICLE_INTEGER_COLUMNS,
        accepted,
        quarantine,
    )
    results = values.combine_integer_validation_results(
        accepted.read(), quarantine.read(), VEHICLE_INTEGER_COLUMNS
    )
    return results.select(
        "entity_id", *VEHICLE_INTEGER_COLUMNS, "bad_columns", "accepted"
    )

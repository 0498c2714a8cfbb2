"""Predefined queries that run the profile pipeline and its joins on an extract directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.functions.nulls import nullify_null_tokens
from fleetloom.operators.cleaning import normalize_nulls
from fleetloom.operators.columns import with_null_count
from fleetloom.operators.totals import high_water_mark
from fleetloom.plans import defaults
from fleetloom.plans.defaults import PARTNER_ID, PROFILE_CONFIG, RUN_TIME
from fleetloom.plans.profiles import links, refresh
from fleetloom.plans.profiles.build import (
    Fleet,
    build_profile,
    build_unique_profile,
    label_vehicles,
)
from fleetloom.plans.profiles.layout import (
    BACK_OFFICE_TABLES,
    SOURCE_NAMES,
    build_profile_catalog,
    read_profile_sources,
)
from fleetloom.plans.profiles.preflight import run_all_checks
from fleetloom.plans.settings.thresholds import get_current_thresholds
from fleetloom.sources.catalog import read_extract, read_extracts
from fleetloom.sources.parquet import ParquetFolder


def partner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partner's full 87-column profile without writing it."""
    return build_profile(
        read_profile_sources(spark, data_dir), PROFILE_CONFIG, RUN_TIME
    )


def profile_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and read back profile columns that cover every source."""
    target = defaults.create_scratch_table(spark, "profile")
    catalog = build_profile_catalog(ParquetFolder(data_dir), partner_id=PARTNER_ID)
    refresh.refresh_profile(
        spark,
        catalog,
        target,
        defaults.create_empty_checkpoint_log(spark),
        PROFILE_CONFIG,
        RUN_TIME,
    )
    return target.read().select(
        "entity_id",
        "updated_at_entity",
        "status",
        "maker_description",
        "client_name_client",
        "service_provider_name",
        "zonal_manager_client",
        "key_account_manager_client",
        "calibration_file_encoded",
        "overall_threshold",
        "model_name",
        "is_bowser_vehicle",
        "created_at",
    )


def profile_build_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile's timestamps in India Standard Time, with a null count for each row."""
    profile = build_profile(
        read_profile_sources(spark, data_dir),
        PROFILE_CONFIG,
        RUN_TIME,
        local_times=True,
    )
    return with_null_count(profile).select(
        "entity_id",
        "created_at_entity",
        "updated_at_entity",
        "activated_at",
        "deactivated_at",
        "invoice_date",
        "client_name_client",
        "created_at_client",
        "updated_at_client",
        "overall_threshold",
        "created_at",
        "updated_at",
        "null_count",
    )


def profile_one_row_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile deduplicated to one row per vehicle, without matching null join keys."""
    profile = build_unique_profile(
        read_extracts(spark, data_dir, SOURCE_NAMES), PROFILE_CONFIG, RUN_TIME
    )
    return with_null_count(profile).select(
        "entity_id",
        "client_login_id",
        "device_unique_id_fk",
        "manufacturing_year",
        "client_name_client",
        "created_at_client",
        "service_provider_name",
        "zonal_manager_client",
        "max_tank_capacity",
        "calibration_filename",
        "overall_threshold",
        "model_name",
        "null_count",
    )


def profile_publish_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all partners, refresh one partition in the next run, and aggregate the stored rows by partner."""
    sources = read_profile_sources(spark, data_dir)
    target = defaults.create_scratch_table(spark, "profile")
    fleet = Fleet.of(sources, PROFILE_CONFIG)
    refresh.publish_all_partners(sources, target, PROFILE_CONFIG, RUN_TIME, fleet)
    refresh.refresh_partner(
        sources, target, PROFILE_CONFIG, RUN_TIME + defaults.RUN_INTERVAL, fleet
    )
    return (
        target.read()
        .groupBy("partner_login_id")
        .agg(
            F.count("*").alias("profile_rows"),
            F.count_distinct("entity_id").alias("vehicles"),
            F.sum("calibration_file_encoded").alias("spreadsheet_rows"),
            F.count_distinct("maker_description").alias("makers"),
            F.avg("overall_threshold").alias("mean_threshold"),
            F.max("created_at").alias("loaded_at"),
        )
    )


def profile_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the profile, upsert from the change feed, and read back the result."""
    sources = read_profile_sources(spark, data_dir)
    target = defaults.create_scratch_table(spark, "profile")
    target.replace(build_profile(sources, PROFILE_CONFIG, RUN_TIME))
    changes = read_extract(spark, data_dir, "entity_changes")
    refresh.upsert_profile(
        sources,
        changes,
        target,
        defaults.create_empty_checkpoint_log(spark),
        PROFILE_CONFIG,
        defaults.UPSERT_TIME,
    )
    return with_null_count(target.read()).select(
        "entity_id",
        "updated_at_entity",
        "status",
        "client_login_id",
        "device_unique_id_fk",
        "maker_description",
        "service_provider_name",
        "max_tank_capacity",
        "overall_threshold",
        "model_name",
        "created_at",
        "updated_at",
        "null_count",
    )


def refresh_preflight_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all preflight checks and report whether each would block the refresh."""
    return run_all_checks(
        read_extracts(spark, data_dir, [*BACK_OFFICE_TABLES, "vehicle_algo_details"]),
        PROFILE_CONFIG,
    )


def partner_vehicle_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the partner's vehicles to their clients, keeping overlapping columns from both sides."""
    clients = links.filter_partner(
        read_extract(spark, data_dir, "client_details"), PARTNER_ID
    )
    shared_columns = ("status", "client_name", "video_telematics_type", "created_at")
    paired_columns = [
        name + suffix for name in shared_columns for suffix in ("", "_client")
    ]
    roster = links.join_client(read_extract(spark, data_dir, "entities"), clients)
    return roster.select(
        "entity_id",
        "client_id",
        "client_login_id",
        "vehicle_number",
        *paired_columns,
        "zone"
    )


def client_manager_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client row with the usernames of its zonal and key account managers."""
    clients = read_extract(spark, data_dir, "client_details")
    users = read_extract(spark, data_dir, "staff_users")
    return links.resolve_managers(clients, users).select(
        F.col("id").alias("client_id"),
        "login_id",
        "partner_login_id",
        nullify_null_tokens("zonal_manager").alias("zonal_manager_client"),
        nullify_null_tokens("key_account_manager").alias("key_account_manager_client"),
    )


def vehicle_sim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each vehicle's mobile service provider through its SIM."""
    tables = read_extracts(
        spark, data_dir, ["entities", "sim_details", "service_providers"]
    )
    sims = tables["sim_details"].select("id", "service_provider_id")
    sims_with_provider = links.join_service_provider(
        sims, normalize_nulls(tables["service_providers"])
    )
    return links.join_sim(
        tables["entities"].select("entity_id", "sim_id"), sims_with_provider
    )


def vehicle_fuel_calibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle to all of its fuel calibrations."""
    vehicles = read_extract(spark, data_dir, "entities").select("entity_id")
    joined = links.join_fuel_calibration(
        vehicles, read_extract(spark, data_dir, "fuel_calibration_detail")
    )
    return normalize_nulls(
        joined.select(
            "entity_id",
            "fuel_calibration_id",
            "fuel_sensor_type",
            "min_tank_capacity",
            "max_tank_capacity",
            "has_secondary_tank",
            "calibration_filename",
            "calibration_file_encoded",
        )
    )


def vehicle_device_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle to all records of its tracking device and their device models."""
    tables = read_extracts(
        spark, data_dir, ["entities", "device_details", "device_models"]
    )
    devices = tables["device_details"].select("unique_device_id", "device_model_id")
    devices_with_model = links.join_device_model(
        devices, normalize_nulls(tables["device_models"])
    )
    return links.join_device(
        tables["entities"].select("entity_id", links.DEVICE_KEY), devices_with_model
    )


def vehicle_effective_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's effective threshold and whether it fell back to the default."""
    vehicles = read_extract(spark, data_dir, "entities").select(
        "entity_id", links.DEVICE_KEY
    )
    thresholds = get_current_thresholds(
        read_extract(spark, data_dir, "vehicle_algo_details")
    )
    return links.join_latest_threshold(vehicles, thresholds)


def vehicle_status_bowser_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's status label and bowser (fuel tanker) flag."""
    vehicles = read_extract(spark, data_dir, "entities").select(
        "entity_id", links.DEVICE_KEY, "status"
    )
    return label_vehicles(vehicles, defaults.BOWSER_DEVICES)

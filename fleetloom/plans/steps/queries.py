"""Queries that apply a single refresh step to full tables in a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom import config
from fleetloom.functions import codes, names, times
from fleetloom.functions.json_values import json_number
from fleetloom.operators import cleaning, columns, totals
from fleetloom.operators.joins import enrich
from fleetloom.plans import defaults
from fleetloom.plans.defaults import PARTNER_ID, PROFILE_CONFIG, RUN_TIME
from fleetloom.plans.profiles import layout, links
from fleetloom.plans.profiles.links import DEVICE_KEY
from fleetloom.plans.profiles.refresh import refresh_profile
from fleetloom.plans.settings.thresholds import (
    get_current_settings,
    get_current_thresholds,
)
from fleetloom.sources.catalog import (
    Catalog,
    load_sources,
    read_extract,
    read_extracts,
    read_query,
    read_table,
)
from fleetloom.sources.parquet import ParquetFolder
from fleetloom.sources.schemas import SCHEMAS

CONTACT_COLUMNS = ("email", "contact_number", "pan_number", "address")


# Reading and writing


def scanned_calibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calibration table with the schema used by the refresh."""
    return read_table(spark, _build_catalog(data_dir)["fuel_calibration_detail"])


def queried_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the platform's users with a SQL query."""
    return read_query(
        spark, ParquetFolder(data_dir), "SELECT id, username FROM staff_users"
    )


def loaded_source_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the partner's refresh loads from each source."""
    return totals.row_counts(load_sources(spark, _build_catalog(data_dir)))


def extract_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each extract."""
    return totals.row_counts(read_extracts(spark, data_dir, list(SCHEMAS)))


def newest_vehicle_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark that the next checkpoint would store."""
    return totals.high_water_mark(
        read_extract(spark, data_dir, "entities"), "updated_at"
    )


def refresh_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh and count the rows in its sources and its two output tables."""
    catalog = _build_catalog(data_dir)
    target = defaults.create_scratch_table(spark, "profile")
    checkpoint_log = defaults.create_empty_checkpoint_log(spark)
    refresh_profile(spark, catalog, target, checkpoint_log, PROFILE_CONFIG, RUN_TIME)
    return totals.row_counts(
        {
            **load_sources(spark, catalog),
            "profile": target.read(),
            "checkpoints": checkpoint_log.read(),
        }
    )


# Filtering and projection


def partner_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client rows that belong to the partner."""
    clients = _read(
        spark,
        data_dir,
        "client_details",
        "id",
        "login_id",
        "client_name",
        "partner_login_id",
        "status",
    )
    return links.filter_partner(clients, PARTNER_ID)


def clients_under_profile_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the client columns that the profile renames and apply their new names."""
    clients = _read(spark, data_dir, "client_details", "id", *layout.CLIENT_RENAMES)
    return columns.rename_columns(clients, {"id": "client_id", **layout.CLIENT_RENAMES})


def clients_without_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the contact and tax columns from the client table."""
    return columns.drop_columns(
        read_extract(spark, data_dir, "client_details"), CONTACT_COLUMNS
    )


def needed_vehicle_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw vehicle columns required to build the profile."""
    return columns.select_contract(
        read_extract(spark, data_dir, "entities"),
        layout.get_required_columns("entities"),
    )


def winning_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest settings document for each device."""
    return get_current_settings(read_extract(spark, data_dir, "vehicle_algo_details"))


# Joins


def calibrations_with_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join calibrations to their client rows, suffixing client columns whose names collide."""
    calibrations = _read(
        spark, data_dir, "fuel_calibration_detail", "id", "client_login_id", "status"
    )
    clients = _read(spark, data_dir, "client_details", "id", "login_id", "status")
    return enrich(
        calibrations, clients, "client_login_id", "login_id", suffix="_client"
    )


def vehicles_with_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle to its matching client rows, including their partner IDs."""
    clients = _read(
        spark, data_dir, "client_details", "id", "login_id", "partner_login_id"
    )
    return links.join_client(
        _read_vehicles(spark, data_dir, "client_login_id"), clients
    )


def zonal_manager_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each client row's zonal manager ID to the raw username."""
    clients = _read(spark, data_dir, "client_details", "id", "zonal_manager")
    return links.resolve_zonal_manager(
        clients, read_extract(spark, data_dir, "staff_users")
    )


def account_manager_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each client row's key account manager ID to the raw username."""
    clients = _read(spark, data_dir, "client_details", "id", "key_account_manager")
    return links.resolve_account_manager(
        clients, read_extract(spark, data_dir, "staff_users")
    )


def vehicles_with_sims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join vehicles to SIMs, showing whether each has a match and the SIM's provider ID."""
    sims = _read(spark, data_dir, "sim_details", "id", "service_provider_id")
    return links.join_sim(_read_vehicles(spark, data_dir, "sim_id"), sims)


def sims_with_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every SIM, installed or not, with its raw provider name."""
    sims = _read(spark, data_dir, "sim_details", "id", "service_provider_id")
    return links.join_service_provider(
        sims, read_extract(spark, data_dir, "service_providers")
    )


def vehicles_with_calibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle to all its calibrations, including their raw file names and statuses."""
    column_names = "id", "vehicle_id", "status", "calibration_filename"
    calibrations = _read(spark, data_dir, "fuel_calibration_detail", *column_names)
    return links.join_fuel_calibration(
        _read_vehicles(spark, data_dir, "status"), calibrations
    )


def devices_with_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every device record, installed or not, with its raw model name and type."""
    devices = _read(
        spark, data_dir, "device_details", "unique_device_id", "device_model_id"
    )
    return links.join_device_model(
        devices, read_extract(spark, data_dir, "device_models")
    )


def vehicles_with_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle to all matching device records."""
    devices = _read(
        spark, data_dir, "device_details", "unique_device_id", "device_model_id"
    )
    return links.join_device(_read_vehicles(spark, data_dir, DEVICE_KEY), devices)


def vehicles_with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each vehicle with the threshold used in its profile."""
    thresholds = get_current_thresholds(
        read_extract(spark, data_dir, "vehicle_algo_details")
    )
    return links.join_latest_threshold(
        _read_vehicles(spark, data_dir, DEVICE_KEY), thresholds
    ).drop("is_default")


# Column transformations


def bowser_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag vehicles whose device is on the bowser (fuel tanker) list."""
    flag = codes.flag_membership(DEVICE_KEY, defaults.BOWSER_DEVICES)
    return _read_vehicles(spark, data_dir, DEVICE_KEY).withColumn(
        "is_bowser_vehicle", flag
    )


def spreadsheet_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag calibrations whose file name has the spreadsheet extension."""
    calibrations = _read(
        spark, data_dir, "fuel_calibration_detail", "id", "calibration_filename"
    )
    flag = codes.flag_suffix("calibration_filename", links.SPREADSHEET_SUFFIX)
    return calibrations.withColumn("calibration_file_encoded", flag)


def status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each vehicle's status code to its label."""
    return _read_vehicles(spark, data_dir, "status").withColumn(
        "label", codes.decode_codes("status", config.STATUS_LABELS)
    )


def normalized_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each manufacturer description to lowercase words."""
    vehicles = _read_vehicles(spark, data_dir, "maker_description")
    return vehicles.withColumn("normalized", names.normalize_text("maker_description"))


def makers_without_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each normalized manufacturer description before and after noise word removal."""
    cleaned = names.drop_noise_words("normalized", config.NOISE_WORDS)
    return normalized_makers(spark, data_dir).withColumn("cleaned", cleaned)


def matched_makers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match manufacturer descriptions against the alias rules, keeping the output of each cleaning stage."""
    return makers_without_noise(spark, data_dir).withColumn(
        "maker", names.match_aliases("cleaned", config.MANUFACTURER_ALIAS_RULES)
    )


def canonical_makers_and_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize the manufacturer description and vehicle make to reveal mismatches between them."""
    vehicles = _read_vehicles(spark, data_dir, "maker_description", "vehicle_make")
    for column in ("maker_description", "vehicle_make"):
        vehicles = cleaning.canonicalize_names(
            vehicles, column, config.NOISE_WORDS, config.MANUFACTURER_ALIAS_RULES
        )
    return vehicles


def measures_without_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the profile's floating-point vehicle columns."""
    measure_columns = (
        "gross_vehicle_weight",
        "adblue_capacity",
        "eon_voltage",
        "eoff_voltage",
    )
    return cleaning.nan_to_null(_read_vehicles(spark, data_dir, *measure_columns))


def clients_without_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the client contact columns and replace null-like strings with null."""
    return cleaning.null_tokens_to_null(clients_without_contacts(spark, data_dir))


def device_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the threshold from each device's latest settings, or null if it is missing."""
    threshold = json_number("algo_params", config.THRESHOLD_KEY)
    return winning_settings(spark, data_dir).select(
        "uniqueid", threshold.alias("overall_threshold")
    )


def device_thresholds_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the threshold from each device's latest settings, using the default if it is missing."""
    return cleaning.fill_default(
        device_thresholds(spark, data_dir),
        {"overall_threshold": config.DEFAULT_THRESHOLD},
    )


def vehicle_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each vehicle's creation and last update times from epoch seconds to timestamps."""
    epoch_columns = "created_at", "updated_at"
    return cleaning.epochs_to_timestamps(
        _read_vehicles(spark, data_dir, *epoch_columns), epoch_columns
    )


def lenient_registration_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently parse each registration date as an ISO timestamp."""
    registered_at = times.coerce_timestamp("registration_date")
    return _read_vehicles(spark, data_dir, "registration_date").withColumn(
        "registered_at", registered_at
    )


def local_settings_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settings version's update timestamp and its local time equivalent."""
    settings = _read(spark, data_dir, "vehicle_algo_details", "uniqueid", "updated_at")
    return settings.withColumn(
        "updated_at_local", times.to_local_time("updated_at", config.LOCAL_TIMEZONE)
    )


def stamped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the refresh's audit timestamps to each vehicle."""
    return columns.add_audit_columns(_read_vehicles(spark, data_dir), RUN_TIME)


def vehicle_whole_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast vehicle manufacturing years and wheel counts to integers. A fractional value fails the job."""
    vehicles = _read_vehicles(spark, data_dir, *layout.INTEGER_COLUMNS)
    return cleaning.cast_int64_strict(vehicles, layout.INTEGER_COLUMNS)


def _build_catalog(data_dir: str) -> Catalog:
    return layout.build_profile_catalog(ParquetFolder(data_dir), partner_id=PARTNER_ID)


def _read(
    spark: SparkSession, data_dir: str, table: str, *column_names: str
) -> DataFrame:
    return read_extract(spark, data_dir, table).select(*column_names)


def _read_vehicles(spark: SparkSession, data_dir: str, *column_names: str) -> DataFrame:
    return _read(spark, data_dir, "entities", "entity_id", *column_names)

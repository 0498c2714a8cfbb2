"""Predefined queries that run the reports on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.plans.defaults import FIRST_MONTH, LAST_MONTH, RUN_TIME
from fleetloom.plans.reports import accounts, fleet, lifecycle
from fleetloom.sources.catalog import read_extract, read_extracts


def fleet_composition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles by zone, maker and type, with all subtotals."""
    return fleet.build_composition_cube(
        _read_vehicles(spark, data_dir), _read_clients(spark, data_dir)
    )


def top_models_per_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common models for each maker."""
    return fleet.get_top_models(_read_vehicles(spark, data_dir))


def provider_device_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles in each status by mobile network and device type."""
    table_names = [
        "entities",
        "sim_details",
        "service_providers",
        "device_details",
        "device_models",
    ]
    return fleet.count_statuses_by_network_and_device(
        read_extracts(spark, data_dir, table_names)
    )


def idle_sim_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cost of idle SIM cards."""
    return fleet.idle_sims(
        read_extract(spark, data_dir, "sim_details"), _read_vehicles(spark, data_dir)
    )


def document_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's documents that have expired or will expire within 30 days of the extract date."""
    return fleet.count_expiring_documents(
        _read_vehicles(spark, data_dir), RUN_TIME.date()
    )


def client_fleet_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet penetration and calibration backlog per client."""
    calibrations = read_extract(spark, data_dir, "fuel_calibration_detail")
    return accounts.build_client_scorecard(
        _read_clients(spark, data_dir), _read_vehicles(spark, data_dir), calibrations
    )


def manager_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zonal and key account managers by active vehicle count."""
    users = read_extract(spark, data_dir, "staff_users")
    return accounts.rank_managers(
        _read_clients(spark, data_dir), users, _read_vehicles(spark, data_dir)
    )


def reseller_chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account's root reseller and roll up vehicle counts through the hierarchy."""
    return accounts.build_reseller_rollup(
        _read_clients(spark, data_dir), _read_vehicles(spark, data_dir)
    )


def monthly_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active vehicles by partner and month."""
    return lifecycle.compute_monthly_fleet(
        _read_vehicles(spark, data_dir),
        _read_clients(spark, data_dir),
        FIRST_MONTH,
        LAST_MONTH,
    )


def activation_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vehicle retention by monthly activation cohort."""
    return lifecycle.compute_cohort_retention(
        _read_vehicles(spark, data_dir), LAST_MONTH
    )


def activation_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute creation-to-activation lead time by solution type and vehicle type."""
    return lifecycle.compute_lead_times(_read_vehicles(spark, data_dir))


def vehicle_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicle survival curves by solution type."""
    return lifecycle.estimate_survival_curves(_read_vehicles(spark, data_dir), RUN_TIME)


def _read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "entities")


def _read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "client_details")

"""Entry points that run the calibration jobs on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.plans.calibrations.bundles import mine_association_rules
from fleetloom.plans.calibrations.tanks import (
    find_capacity_outliers,
    validate_curves,
    flatten_tanks,
)
from fleetloom.sources.catalog import read_extract


def calibration_tanks_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tank in each calibration."""
    return flatten_tanks(_read_calibrations(spark, data_dir))


def calibration_curve_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each calibration's curve against its declared capacity."""
    return validate_curves(_read_calibrations(spark, data_dir))


def tank_capacity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibrations whose capacity is an outlier for the vehicle model."""
    return find_capacity_outliers(
        read_extract(spark, data_dir, "entities"), _read_calibrations(spark, data_dir)
    )


def data_type_bundle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules that suggest which data types a calibration may be missing."""
    return mine_association_rules(_read_calibrations(spark, data_dir))


def _read_calibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "fuel_calibration_detail")

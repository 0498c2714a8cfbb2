"""Predefined queries that run the settings jobs on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.plans.defaults import ARCHIVE_BEFORE, create_scratch_table
from fleetloom.plans.settings import history, sketches, upkeep
from fleetloom.plans.settings.thresholds import (
    get_current_settings,
    readable_threshold,
    with_threshold,
)
from fleetloom.sources.catalog import read_extract
from fleetloom.storage import create_scratch_folder


def latest_device_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's current version and threshold. An unreadable current threshold fails the job."""
    current_settings = with_threshold(
        get_current_settings(_read_settings(spark, data_dir))
    )
    return current_settings.select(
        "uniqueid",
        "updated_at",
        "created_at",
        readable_threshold("uniqueid").alias("overall_threshold"),
    )


def settings_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into typed and quarantine tables, and return their union."""
    typed_table = create_scratch_table(spark, "settings")
    quarantine_table = create_scratch_table(spark, "quarantine")
    upkeep.load_typed_settings(
        _read_settings(spark, data_dir), typed_table, quarantine_table
    )
    return typed_table.read().unionByName(quarantine_table.read().drop("algo_params"))


def settings_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the keys and value types in the settings JSON."""
    return history.summarize_json_keys(_read_settings(spark, data_dir))


def threshold_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold validity periods for each device."""
    return history.build_validity_periods(_read_settings(spark, data_dir))


def threshold_asof_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold in effect at the time of each vehicle change."""
    return history.get_thresholds_as_of_changes(
        read_extract(spark, data_dir, "entity_changes"), _read_settings(spark, data_dir)
    )


def settings_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history into a live table and an archive, and count kept, archived and duplicate rows per device."""
    archive = upkeep.get_settings_archive(
        spark, create_scratch_folder(spark, "archive")
    )
    return upkeep.compact_history(
        _read_settings(spark, data_dir),
        create_scratch_table(spark, "history"),
        archive,
        ARCHIVE_BEFORE,
    )


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly HyperLogLog sketches and use them to estimate the distinct devices reconfigured per period."""
    sketch_table = create_scratch_table(spark, "sketches")
    sketch_table.replace(
        sketches.build_monthly_device_sketches(_read_settings(spark, data_dir))
    )
    return sketches.estimate_devices_per_period(sketch_table.read())


def approx_threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the thresholds saved in each month."""
    return sketches.compute_monthly_threshold_quantiles(_read_settings(spark, data_dir))


def _read_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "vehicle_algo_details")

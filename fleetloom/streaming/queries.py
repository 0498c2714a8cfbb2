"""Preconfigured streaming queries that replay the extracted feeds to completion and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.operators.columns import with_null_count
from fleetloom.plans.defaults import PROFILE_CONFIG, create_scratch_table
from fleetloom.plans.profiles.layout import read_profile_sources
from fleetloom.sources.catalog import read_extract
from fleetloom.sources.feeds import replay_extract
from fleetloom.storage import create_scratch_folder
from fleetloom.streaming import settings, vehicles


def stream_change_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each change exactly once and return the archived records."""
    archive = vehicles.get_change_archive(
        spark, create_scratch_folder(spark, "changes")
    )
    vehicles.ingest_changes(
        _replay_changes(spark, data_dir), archive, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return with_null_count(archive.read().drop(archive.partition_by)).select(
        "change_id",
        "op",
        "extracted_at",
        "entity_id",
        "updated_at",
        "status",
        "client_login_id",
        "device_unique_id_fk",
        "sim_id",
        "odometer_distance",
        "maker_description",
        "sitedetails",
        "null_count",
    )


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change feed into the partner's profile table and return the result."""
    target = create_scratch_table(spark, "profile")
    sources = read_profile_sources(spark, data_dir)
    query = vehicles.maintain_profile(
        _replay_changes(spark, data_dir),
        sources,
        target,
        PROFILE_CONFIG,
        _create_checkpoint_dir(spark),
    )
    query.awaitTermination()
    vehicles.require_empty_quarantine(target)
    return with_null_count(target.read()).select(
        "entity_id",
        "updated_at_entity",
        "status",
        "client_login_id",
        "device_unique_id_fk",
        "maker_description",
        "client_name_client",
        "service_provider_name",
        "zonal_manager_client",
        "max_tank_capacity",
        "overall_threshold",
        "model_name",
        "null_count",
    )


def stream_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vehicle status transitions."""
    history_table = create_scratch_table(spark, "steps")
    snapshot_df = read_extract(spark, data_dir, "entities")
    vehicles.track_status(
        _replay_changes(spark, data_dir),
        snapshot_df,
        history_table,
        _create_checkpoint_dir(spark),
    ).awaitTermination()
    return vehicles.status_transitions(history_table)


def stream_client_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and activated vehicle counts per client at the end of the feed."""
    counts_table = create_scratch_table(spark, "counts")
    applied_table = create_scratch_table(spark, "applied")
    changes_df = _replay_changes(spark, data_dir)
    snapshot_df = read_extract(spark, data_dir, "entities")
    vehicles.maintain_client_counts(
        changes_df,
        snapshot_df,
        counts_table,
        applied_table,
        _create_checkpoint_dir(spark),
    ).awaitTermination()
    return counts_table.read()


def stream_latest_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest threshold at the end of the feed."""
    target = create_scratch_table(spark, "thresholds")
    settings.maintain_thresholds(
        _replay_settings(spark, data_dir), target, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return target.read()


def stream_settings_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settings write metrics for 24-hour windows that slide every 12 hours."""
    target = create_scratch_table(spark, "windows")
    settings.monitor_writes(
        _replay_settings(spark, data_dir), target, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return target.read()


def stream_settings_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's tuning sessions."""
    target = create_scratch_table(spark, "sessions")
    settings.maintain_sessions(
        _replay_settings(spark, data_dir), target, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return target.read()


def stream_change_settings_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each edit to an activated vehicle, count its device's settings writes in the next 24 hours."""
    matches_table = create_scratch_table(spark, "matches")
    writes_table = create_scratch_table(spark, "writes")
    feeds = _replay_changes(spark, data_dir), _replay_settings(spark, data_dir)
    settings.match_edits_to_settings(
        *feeds, matches_table, writes_table, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return matches_table.read()


def _replay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_extract(spark, data_dir, "entity_changes")


def _replay_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_extract(spark, data_dir, "vehicle_algo_details")


def _create_checkpoint_dir(spark: SparkSession) -> str:
    return create_scratch_folder(spark, "stream")

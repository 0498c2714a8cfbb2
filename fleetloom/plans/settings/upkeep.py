"""Maintenance jobs that rewrite the settings history: typed loading and compaction."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetloom.functions.times import timestamp_literal, month_start
from fleetloom.operators.columns import union_all
from fleetloom.operators.joins import anti_join
from fleetloom.plans.settings.thresholds import (
    UNREADABLE,
    get_current_settings,
    with_threshold,
)
from fleetloom.sinks.archive import Archive
from fleetloom.sinks.published import PublishedTable
from fleetloom.sources.schemas import VEHICLE_ALGO_DETAILS
from fleetloom.storage import materialize, materialized

_COLUMNS = VEHICLE_ALGO_DETAILS.names


def load_typed_settings(
    settings: DataFrame, typed_table: PublishedTable, quarantine_table: PublishedTable
) -> None:
    """Parse each version once, write readable ones to the typed table and quarantine the rest with their raw JSON."""
    is_unreadable = F.col("outcome") == UNREADABLE
    parsed = with_threshold(settings).withColumn(
        "algo_params", F.when(is_unreadable, F.col("algo_params"))
    )
    with materialized(typed_table.spark, parsed, "settings") as versions:
        quarantine_table.replace(versions.filter(is_unreadable))
        typed_table.replace(versions.filter(~is_unreadable).drop("algo_params"))


def get_settings_archive(spark: SparkSession, path: str) -> Archive:
    """Return the archive of superseded settings, partitioned by the UTC month of ``updated_at``."""
    schema = StructType(
        [*VEHICLE_ALGO_DETAILS, StructField("updated_month", DateType())]
    )
    return Archive(spark, path, schema, _COLUMNS, "updated_month")


def compact_history(
    settings: DataFrame,
    history_table: PublishedTable,
    archive: Archive,
    cutoff: datetime,
) -> DataFrame:
    """Drop exact duplicates and move superseded versions older than ``cutoff`` to the archive.

    Current settings are preserved. The archive is append-only and written first, so an interrupted run
    loses no data and ``settings`` may be read from the history table itself. Returns per-device counts of
    the rows now stored (``kept_rows``, ``archived_rows``) and the duplicates removed (``dropped_repeats``).
    """
    deduplicated = settings.groupBy(*_COLUMNS).agg((F.count("*") - 1).alias("repeats"))
    deduplicated = materialize(
        deduplicated.withColumn("version_no", F.monotonically_increasing_id()),
        "settings",
    )
    is_recent = F.coalesce(
        F.col("updated_at") >= timestamp_literal(cutoff), F.lit(False)
    )
    current_before_cutoff = materialize(
        get_current_settings(deduplicated).filter(~is_recent), "winners"
    )
    superseded = anti_join(
        deduplicated.filter(~is_recent), current_before_cutoff, ["version_no"]
    ).select(*_COLUMNS)
    archive.add_missing(
        superseded.withColumn(archive.partition_by, month_start("updated_at"))
    )
    history_table.replace(
        deduplicated.filter(is_recent)
        .unionByName(current_before_cutoff)
        .select(*_COLUMNS)
    )

    row_counts = {
        "kept_rows": history_table.read().select("uniqueid", F.lit(1).alias("rows")),
        "archived_rows": archive.read().select("uniqueid", F.lit(1).alias("rows")),
        "dropped_repeats": deduplicated.filter(F.col("repeats") > 0).select(
            "uniqueid", F.col("repeats").alias("rows")
        ),
    }
    return (
        union_all(
            df.withColumn("tally", F.lit(name)) for name, df in row_counts.items()
        )
        .groupBy("uniqueid")
        .agg(
            *[
                F.sum(F.when(F.col("tally") == name, F.col("rows")).otherwise(0)).alias(
                    name
                )
                for name in row_counts
            ]
        )
    )

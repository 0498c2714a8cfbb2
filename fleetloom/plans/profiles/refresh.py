"""Load the profile by full refresh, per-partner partition overwrite or incremental upsert."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.concurrency import together
from fleetloom.config import ProfileConfig
from fleetloom.errors import RefreshBlockedError
from fleetloom.functions.times import timestamp_literal
from fleetloom.operators.joins import prefilter_by_keys, semi_join
from fleetloom.operators.totals import high_water_mark, row_counts
from fleetloom.plans.changes.merge import apply_changes, is_delete, get_latest_changes
from fleetloom.plans.profiles.build import Dimensions, Fleet, profile_rows
from fleetloom.plans.profiles.layout import get_required_columns
from fleetloom.plans.profiles.links import DEVICE_KEY
from fleetloom.plans.profiles.preflight import check_sources, check_thresholds
from fleetloom.sinks.loads import Log, Target, append_checkpoint, write_full_refresh
from fleetloom.sinks.published import PublishedTable
from fleetloom.sources.catalog import Catalog, Tables, load_sources
from fleetloom.storage import materialized

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    run_time: datetime
    rows_read: dict[str, int]
    rows_written: int


def refresh_profile(
    spark: SparkSession,
    catalog: Catalog,
    target: Target,
    checkpoints: Log,
    config: ProfileConfig,
    now: datetime | None = None,
    *,
    allow_empty: bool = False,
    extract: Callable[[SparkSession, Catalog], Tables] = load_sources,
) -> RefreshReport:
    """Read the nine sources, overwrite the profile and log a checkpoint.

    A failed run raises, keeps the existing profile and writes no checkpoint. If a run is interrupted between
    the load and the checkpoint, the checkpoint log lags the profile. This is safe, and the next run corrects it.

    Args:
        allow_empty: Load even if a back-office table is empty.
        extract: Function that reads the catalog. ``snapshot_sources`` takes a point-in-time snapshot of live databases.

    Raises:
        SourceError: A table cannot be read.
        MissingColumnError: A table is missing a required column.
        RefreshBlockedError: A preflight check failed.
    """
    now = now or datetime.now(UTC)
    sources = extract(spark, catalog)
    rows_read, profile = together(
        spark,
        lambda: dict(row_counts(sources).collect()),
        lambda: _build_validated_profile(sources, config, now, allow_empty),
    )
    log.info("Rows read: %s", rows_read)
    rows_written = write_full_refresh(profile, target)
    log.info("Rows written: %d", rows_written)
    _log_checkpoint(sources["entities"], checkpoints, config, now)
    return RefreshReport(now, rows_read, rows_written)


def publish_all_partners(
    sources: Tables,
    target: PublishedTable,
    config: ProfileConfig,
    now: datetime,
    fleet: Fleet | None = None,
) -> None:
    """Write the profile for all partners, partitioned so that each can be read and refreshed independently.

    Loads from the same ``sources`` whose ``config`` differs only in the partner can share a ``fleet``.
    """
    profile = _build_validated_profile(
        sources, replace(config, partner_id=None), now, fleet=fleet
    )
    target.replace(profile, partition_by="partner_login_id")


def refresh_partner(
    sources: Tables,
    target: PublishedTable,
    config: ProfileConfig,
    now: datetime,
    fleet: Fleet | None = None,
) -> None:
    """Overwrite the configured partner's partition in a table written by :func:`publish_all_partners`.

    See that function for when a ``fleet`` can be shared.
    """
    if config.partner_id is None:
        raise ValueError("Name the partner to refresh")
    target.replace_partition(
        _build_validated_profile(sources, config, now, fleet=fleet), config.partner_id
    )


def upsert_profile(
    sources: Tables,
    changes: DataFrame,
    target: PublishedTable,
    checkpoints: Log,
    config: ProfileConfig,
    now: datetime,
    extracted_after: datetime | None = None,
    compact: bool = True,
) -> None:
    """Rebuild and upsert the profile rows of changed vehicles, then log a checkpoint.

    ``changes`` must be the full feed since the vehicles in ``sources`` were extracted, so that a late-arriving
    change cannot overwrite a newer one. ``extracted_after`` limits the upsert to vehicles with a change extracted
    after that time. ``compact`` rewrites the table as a single load afterwards, which avoids a join on every read.
    Frequent jobs may prefer to compact only periodically.
    """
    changes = changes.select(
        "change_id", "op", "extracted_at", *get_required_columns("entities")
    )
    pending = changes
    if extracted_after is not None:
        pending = semi_join(
            changes,
            changes.filter(F.col("extracted_at") > timestamp_literal(extracted_after)),
            ["entity_id"],
        )
    with materialized(
        target.spark, get_latest_changes(pending), "touched"
    ) as latest_changes:
        device_keys = latest_changes.select(F.col(DEVICE_KEY).alias("uniqueid"))
        settings = prefilter_by_keys(
            sources["vehicle_algo_details"], device_keys, ["uniqueid"]
        )
        dimensions = Dimensions.of(
            {**sources, "vehicle_algo_details": settings}, config
        )
        target.upsert(
            profile_rows(latest_changes.filter(~is_delete()), dimensions, config, now),
            ["entity_id"],
            latest_changes,
        )
    _log_checkpoint(
        apply_changes(sources["entities"], changes), checkpoints, config, now
    )
    if compact:
        target.compact()


def _build_validated_profile(
    sources: Tables,
    config: ProfileConfig,
    now: datetime,
    allow_empty: bool = False,
    fleet: Fleet | None = None,
) -> DataFrame:
    def build_dimensions() -> Dimensions:
        if fleet:
            return fleet.dimensions_of(config.partner_id)
        return Dimensions.of(sources, config).with_stored_thresholds()

    spark = sources["entities"].sparkSession
    dimensions, check_results = together(
        spark, build_dimensions, lambda: check_sources(sources, config).collect()
    )
    check_results += check_thresholds(dimensions.thresholds).collect()
    failures = [
        f"{row.check_name} of {row.subject} ({row.bad_rows} bad of {row.checked_rows} rows)"
        for row in check_results
        if row.blocks_run and not (allow_empty and row.check_name == "not_empty")
    ]
    if failures:
        raise RefreshBlockedError(f"Refresh blocked by: {'; '.join(failures)}")
    if fleet:
        return profile_rows(
            fleet.vehicles, dimensions, config, now, fleet.hot, fleet.equipment
        )
    return profile_rows(sources["entities"], dimensions, config, now)


def _log_checkpoint(
    vehicles: DataFrame, checkpoints: Log, config: ProfileConfig, now: datetime
) -> None:
    # The high-water mark tracks read progress for the whole vehicle table, so it covers all partners.
    append_checkpoint(
        high_water_mark(vehicles, "updated_at"),
        checkpoints,
        config.job_name,
        "entities",
        now,
    )

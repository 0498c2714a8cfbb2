"""Streaming jobs that incrementally update tables from the vehicle CDC feed."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from fleetloom.config import ProfileConfig
from fleetloom.errors import SourceError
from fleetloom.functions.times import utc_day
from fleetloom.operators.joins import semi_join, anti_join
from fleetloom.operators.ordered import OrderedGroups, previous
from fleetloom.operators.ranges import KeyRanges, cluster_by_key
from fleetloom.operators.ranking import latest_per_key
from fleetloom.plans.changes.merge import is_delete, get_latest_changes
from fleetloom.plans.profiles.build import (
    Dimensions,
    find_hot_join_keys,
    profile_rows,
    find_invalid_vehicles,
)
from fleetloom.plans.profiles.layout import get_required_columns
from fleetloom.plans.vehicles import is_activated
from fleetloom.sinks.archive import Archive
from fleetloom.sinks.published import PublishedTable
from fleetloom.sources.catalog import Tables
from fleetloom.sources.schemas import ENTITY_CHANGES
from fleetloom.storage import materialize, materialized
from fleetloom.streaming.batches import apply_batches

log = logging.getLogger(__name__)


def get_change_archive(spark: SparkSession, path: str) -> Archive:
    """Return the archive of ingested changes, partitioned by the UTC date of ``extracted_at``."""
    schema = StructType([*ENTITY_CHANGES, StructField("extracted_on", DateType())])
    return Archive(spark, path, schema, ["change_id"], "extracted_on")


def ingest_changes(
    changes: DataFrame,
    archive: Archive,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Archive each change exactly once, regardless of how often or how late it is redelivered.

    A duplicate carries the timestamp of its first delivery, so deduplication only reads that day's partition.
    The stream therefore does not need to keep previously seen ids in state.
    """

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        with materialized(
            archive.spark, batch_df.distinct(), "changes"
        ) as deduplicated:
            archive.add_missing(
                deduplicated.withColumn(archive.partition_by, utc_day("extracted_at"))
            )

    return apply_batches(changes, checkpoint, process_batch, trigger_interval)


def maintain_profile(
    changes: DataFrame,
    sources: Tables,
    target: PublishedTable,
    config: ProfileConfig,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Upsert profile rows for the vehicles changed in each batch, running a full build first if the table is missing.

    The streaming state holds the latest change per vehicle, so an older change that arrives late only rebuilds
    the same rows. The other sources are snapshotted once, when the stream starts.

    A vehicle with a value that would fail a refresh is excluded from the profile and listed in
    :func:`get_profile_quarantine` until a change with a higher ``change_id`` corrects or deletes it.
    """
    dimensions = Dimensions.of(sources, config).stored()
    quarantine = get_profile_quarantine(target)

    def rebuild_profile_rows(
        vehicles: DataFrame, changed: DataFrame, dimensions: Dimensions
    ) -> None:
        hot_keys = find_hot_join_keys(vehicles)
        with materialized(
            target.spark,
            find_invalid_vehicles(vehicles, dimensions, config, hot_keys),
            "faults",
        ) as invalid:
            if invalid_count := invalid.count():
                log.warning(
                    "%d vehicles with faulty values were put into %s",
                    invalid_count,
                    quarantine.path,
                )
                vehicles = anti_join(vehicles, invalid, ["entity_id"])
            quarantine.upsert(invalid, ["entity_id"], changed)
            target.upsert(
                profile_rows(vehicles, dimensions, config, hot=hot_keys),
                ["entity_id"],
                changed,
            )

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        with materialized(
            target.spark, batch_df.select("change.*"), "touched"
        ) as changed:
            rebuild_profile_rows(
                changed.filter(~is_delete()), changed, dimensions.near(changed)
            )

    if not target.exists():
        rebuild_profile_rows(sources["entities"], sources["entities"], dimensions)
    change = F.struct("op", *get_required_columns("entities"))
    latest_changes = changes.groupBy("entity_id").agg(
        F.max_by(change, "change_id").alias("change")
    )
    return apply_batches(
        latest_changes,
        checkpoint,
        process_batch,
        trigger_interval,
        [target, quarantine],
    )


def get_profile_quarantine(target: PublishedTable) -> PublishedTable:
    """Return the table of vehicles (``entity_id``, ``faults``) that :func:`maintain_profile` excludes from ``target``."""
    return PublishedTable(target.spark, f"{target.path}/quarantine")


def require_empty_quarantine(target: PublishedTable) -> None:
    """Raise if any vehicle is still quarantined because its latest change is invalid."""
    quarantine = get_profile_quarantine(target)
    if quarantine.exists() and (example := quarantine.read().first()):
        raise SourceError(
            f"Vehicle {example.entity_id} has a faulty {example.faults}; see {quarantine.path} for all"
        )


def track_status(
    changes: DataFrame,
    vehicles: DataFrame,
    history: PublishedTable,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Store each change with the vehicle's previous status and an ``is_transition`` flag.

    Changes that keep the same status are also stored, because late-arriving data can turn them into transitions.
    Each batch reads only the key ranges covering its vehicle ids, then upserts the new changes and any existing
    rows whose ``from_status`` or ``is_transition`` changed. Deletes are ignored.
    """
    change_columns = ["change_id", "entity_id", "client_login_id", "to_status"]
    updates = (
        changes.filter(~is_delete())
        .withColumnRenamed("status", "to_status")
        .select(*change_columns)
    )
    snapshot = _materialize_by_entity_id(
        vehicles.select("entity_id", F.col("status").alias("to_status"))
    )
    transition = F.struct("from_status", "is_transition")
    history.order_by = "entity_id"

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        with materialized(history.spark, batch_df.distinct(), "edits") as incoming:
            key_ranges = KeyRanges(incoming, "entity_id")
            pruned_snapshot = key_ranges.narrow(snapshot)
            if not history.exists():
                history.replace(_with_previous_status(incoming, pruned_snapshot))
                return
            existing = semi_join(
                key_ranges.narrow(history.read()), incoming, ["entity_id"]
            )
            combined = existing.select(
                *change_columns, transition.alias("stored")
            ).unionByName(incoming, allowMissingColumns=True)
            with materialized(
                history.spark,
                latest_per_key(combined, ["change_id"], [F.desc("stored")]),
                "edits",
            ) as deduplicated:
                upserts = _with_previous_status(deduplicated, pruned_snapshot).filter(
                    ~transition.eqNullSafe(F.col("stored"))
                )
                history.upsert(upserts.drop("stored"), ["change_id"])

    return apply_batches(
        updates, checkpoint, process_batch, trigger_interval, [history]
    )


def _materialize_by_entity_id(vehicles: DataFrame) -> DataFrame:
    return materialize(cluster_by_key(vehicles, "entity_id"), "vehicles")


def _with_previous_status(updates: DataFrame, snapshot: DataFrame) -> DataFrame:
    # A vehicle's snapshot row has a null change_id, so it sorts before all of that vehicle's changes.
    initial_states = semi_join(snapshot, updates, ["entity_id"], hot_keys=())
    timeline = updates.unionByName(initial_states, allowMissingColumns=True)
    previous_status = F.col("before.to_status")
    is_transition = F.isnotnull("before") & ~previous_status.eqNullSafe(
        F.col("to_status")
    )
    return (
        OrderedGroups.of(updates, ["entity_id"], ["change_id"])
        .scan(timeline, before=previous(F.struct("to_status")))
        .filter(F.isnotnull("change_id"))
        .withColumns({"from_status": previous_status, "is_transition": is_transition})
        .drop("before")
    )


def status_transitions(history: PublishedTable) -> DataFrame:
    """Return the status transitions from a table maintained by :func:`track_status`."""
    transitions = history.read().filter("is_transition")
    return transitions.select(
        "change_id", "entity_id", "client_login_id", "from_status", "to_status"
    )


def maintain_client_counts(
    changes: DataFrame,
    vehicles: DataFrame,
    counts: PublishedTable,
    applied_changes: PublishedTable,
    checkpoint: str,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update each client's ``vehicles`` and ``activated`` counts, starting from the vehicle snapshot.

    ``applied_changes`` stores the latest change per vehicle, so a batch can decrement the old state's counts and
    increment the new state's instead of recounting the fleet. Each batch reads only the key ranges covering its ids.
    """
    snapshot = _materialize_by_entity_id(
        vehicles.select("entity_id", "client_login_id", "status")
    )
    counts.order_by, applied_changes.order_by = "client_login_id", "entity_id"
    if not counts.exists():
        counts.replace(_aggregate_client_counts(snapshot.withColumn("step", F.lit(1))))

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        existing = (
            snapshot.unionByName(applied_changes.read(), allowMissingColumns=True)
            if applied_changes.exists()
            else snapshot
        )
        with (
            materialized(
                counts.spark, get_latest_changes(batch_df), "changes"
            ) as incoming,
            materialized(
                counts.spark, _get_state_changes(existing, incoming), "moves"
            ) as state_changes,
        ):
            # Write the counts first: once ``applied_changes`` is updated, a replayed batch finds no state changes.
            if not counts.has_batch(batch_name):
                _apply_count_deltas(counts, state_changes, batch_name)
            applied_changes.upsert(
                state_changes.select("entity_id", "after.*"), ["entity_id"]
            )

    change_feed = changes.select("change_id", "op", *snapshot.columns)
    return apply_batches(
        change_feed,
        checkpoint,
        process_batch,
        trigger_interval,
        [counts, applied_changes],
    )


def _get_state_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``before`` and ``after`` state of each vehicle whose incoming change has a higher ``change_id``."""
    state = F.struct("change_id", "op", "client_login_id", "status")
    return (
        semi_join(
            KeyRanges(incoming, "entity_id").narrow(existing),
            incoming,
            ["entity_id"],
            hot_keys=(),
        )
        .unionByName(
            incoming.withColumn("is_new", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("entity_id")
        .agg(
            F.max(F.when(F.isnull("is_new"), state)).alias("before"),
            F.max(state).alias("after"),
        )
        .filter(~F.col("after").eqNullSafe(F.col("before")))
    )


def _apply_count_deltas(
    counts: PublishedTable, state_changes: DataFrame, batch_name: str
) -> None:
    decrements = state_changes.filter(F.isnotnull("before")).select(
        "before.*", F.lit(-1).alias("step")
    )
    increments = state_changes.select("after.*", F.lit(1).alias("step"))
    deltas = _aggregate_client_counts(
        decrements.unionByName(increments).filter(~is_delete())
    )
    pruned_counts = KeyRanges(deltas, "client_login_id").narrow(counts.read())
    updated = (
        semi_join(pruned_counts, deltas, ["client_login_id"], hot_keys=())
        .unionByName(deltas)
        .groupBy("client_login_id")
        .agg(F.sum("vehicles").alias("vehicles"), F.sum("activated").alias("activated"))
    )
    counts.upsert(
        updated.filter(F.col("vehicles") > 0),
        ["client_login_id"],
        touched=deltas,
        batch=batch_name,
    )


def _aggregate_client_counts(states: DataFrame) -> DataFrame:
    return states.groupBy("client_login_id").agg(
        F.sum("step").alias("vehicles"),
        F.sum(F.when(is_activated(), F.col("step")).otherwise(0)).alias("activated"),
    )

"""History derived from the change feed, which a full refresh would overwrite."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.times import valid_epoch
from fleetloom.operators.joins import lookup
from fleetloom.operators.ordered import (
    OrderedGroups,
    following,
    max_before,
    min_after,
    previous,
    sum_before,
)
from fleetloom.plans.changes.merge import is_delete
from fleetloom.plans.vehicles import get_status_conditions
from fleetloom.storage import materialize

ASSIGNMENT_COLUMNS = ("client_login_id", "device_unique_id_fk", "sim_id", "status")


def build_version_history(
    vehicles: DataFrame,
    changes: DataFrame,
    tracked_columns: Sequence[str] = ASSIGNMENT_COLUMNS,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per vehicle and version of ``tracked_columns``.

    The snapshot row opens the first version, with a null ``from_change_id``. A delete closes a version
    without opening another.
    """
    state = F.struct(*tracked_columns)
    events = vehicles.select(
        "entity_id", F.lit(None).cast("long").alias("change_id"), state.alias("state")
    )
    events = events.unionByName(
        changes.select(
            "entity_id", "change_id", F.when(~is_delete(), state).alias("state")
        )
    )
    vehicle_groups = OrderedGroups.of(changes, ["entity_id"], ["change_id"])
    # Wrap the state in a struct so that a delete is carried forward as a value, not skipped as a null.
    transitions = vehicle_groups.scan(
        events.distinct(), before=previous(F.struct("state"))
    ).filter(~F.col("state").eqNullSafe(F.col("before.state")))
    opens_version = F.isnotnull("state")
    prior_version_count = sum_before(opens_version.cast("int"))
    return (
        vehicle_groups.scan(
            vehicle_groups.settled(transitions),
            to_change_id=following("change_id"),
            earlier=prior_version_count,
        )
        .filter(opens_version)
        .select(
            "entity_id",
            (F.col("earlier") + 1).cast("int").alias("version_no"),
            "state.*",
            F.col("change_id").alias("from_change_id"),
            "to_change_id",
            F.isnull("to_change_id").alias("is_current"),
        )
    )


def audit_deliveries(changes: DataFrame) -> DataFrame:
    """Audit each delivery for changes that are duplicated, out of order, or behind the high-water mark."""
    distinct_changes = changes.groupBy("extracted_at", "entity_id", "change_id").agg(
        F.count("*").alias("copies"), F.max(valid_epoch("updated_at")).alias("edited")
    )
    distinct_changes = OrderedGroups.of(changes, ["entity_id"], ["change_id"]).scan(
        distinct_changes, overtaken_at=min_after("extracted_at")
    )
    max_update_times = changes.groupBy("extracted_at").agg(
        F.max(valid_epoch("updated_at")).alias("newest")
    )
    max_update_times = materialize(max_update_times, "deliveries")
    watermarks = (
        OrderedGroups.of(max_update_times, [], ["extracted_at"])
        .scan(max_update_times, mark=max_before("newest"))
        .drop("newest")
    )
    return (
        lookup(distinct_changes, watermarks, "extracted_at", keys_from=changes)
        .groupBy("extracted_at")
        .agg(
            F.sum("copies").alias("delivered_rows"),
            F.count("*").alias("changes"),
            F.timestamp_seconds(F.max("mark")).alias("mark_before"),
            F.count_if(F.col("edited") < F.col("mark")).alias("behind_mark"),
            F.count_if(F.isnull("edited")).alias("undated"),
            F.count_if(F.col("overtaken_at") < F.col("extracted_at")).alias(
                "out_of_order"
            ),
        )
    )


def count_statuses_by_run(vehicles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the fleet's status counts as of each delivery of the change feed.

    To avoid rebuilding the snapshot for every run, each vehicle state contributes +1 when it is delivered
    and -1 when a higher ``change_id`` is first delivered. A running total over the runs gives the counts.
    """
    null_extracted_at = F.lit(None).cast("timestamp").alias("extracted_at")
    snapshot_states = vehicles.select(
        "entity_id",
        F.lit(None).cast("long").alias("change_id"),
        null_extracted_at,
        "status",
    )
    change_states = changes.select(
        "entity_id", "change_id", "extracted_at", "status", "op"
    ).distinct()
    states = OrderedGroups.of(changes, ["entity_id"], ["change_id"]).scan(
        snapshot_states.unionByName(change_states, allowMissingColumns=True),
        replaced_at=min_after("extracted_at"),
    )
    is_visible = ~is_delete() & F.coalesce(
        F.col("extracted_at") < F.col("replaced_at"), F.lit(True)
    )
    is_superseded = is_visible & F.isnotnull("replaced_at")
    deltas = F.array(
        F.struct(
            F.col("extracted_at").alias("run_at"), is_visible.cast("int").alias("step")
        ),
        F.struct(
            F.col("replaced_at").alias("run_at"),
            (-is_superseded.cast("int")).alias("step"),
        ),
    )
    count_conditions = {"vehicles": F.lit(True), **get_status_conditions()}
    net_deltas = (
        states.select("status", F.inline(deltas))
        .groupBy("run_at")
        .agg(
            *[
                F.sum(F.when(condition, F.col("step")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    # The snapshot has a null run_at, which sorts first and so seeds every running total.
    net_deltas = materialize(net_deltas, "runs")
    return (
        OrderedGroups.of(net_deltas, [], ["run_at"])
        .scan(
            net_deltas,
            **{f"earlier_{name}": sum_before(name) for name in count_conditions},
        )
        .filter(F.isnotnull("run_at"))
        .select(
            "run_at",
            *[
                (F.col(f"earlier_{name}") + F.col(name)).alias(name)
                for name in count_conditions
            ],
        )
    )

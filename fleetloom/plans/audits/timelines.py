"""Temporal audits: vehicle lifecycle consistency, overlapping device assignments and refresh lag."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.config import ACTIVATED, DEACTIVATED
from fleetloom.functions.nulls import is_null_like
from fleetloom.functions.times import set_epoch, time_bucket
from fleetloom.operators.ordered import OrderedGroups, following, previous, sum_before
from fleetloom.plans.vehicles import get_service_periods


def lifecycle_violations(vehicles: DataFrame) -> DataFrame:
    """Check that each vehicle's timestamps and status are consistent, returning one row per violation."""
    created_at, updated_at, activated_at, deactivated_at = map(
        set_epoch, ("created_at", "updated_at", "activated_at", "deactivated_at")
    )
    rules = {
        "updated_before_created": updated_at < created_at,
        "activated_before_created": activated_at < created_at,
        "deactivated_before_activated": deactivated_at < activated_at,
        "active_without_start": (F.col("status") == ACTIVATED) & activated_at.isNull(),
        "inactive_without_end": (F.col("status") == DEACTIVATED)
        & deactivated_at.isNull(),
    }
    violations = F.array(
        *[F.when(condition, name) for name, condition in rules.items()]
    )
    return vehicles.select(
        "entity_id", F.explode(violations).alias("violation"), "client_login_id"
    ).filter(F.isnotnull("violation"))


def device_overlaps(vehicles: DataFrame) -> DataFrame:
    """Find devices assigned to multiple vehicles at once, using a running count of active assignments."""
    key = "device_unique_id_fk"
    periods = get_service_periods(vehicles.filter(~is_null_like(key)))
    deltas = F.array(
        F.struct(F.col("live_from").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("live_until").alias("at"), F.lit(-1).alias("step")),
    )
    events = (
        periods.filter(~F.col("live_from").eqNullSafe(F.col("live_until")))
        .select(key, F.inline(deltas))
        .dropna()
    )
    # Sum the deltas per second first so that back-to-back periods do not count as overlapping.
    net_deltas = events.groupBy(key, "at").agg(
        F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("starts")
    )
    active_count = F.col("earlier") + F.col("net")
    return (
        OrderedGroups.of(events, [key], ["at"])
        .scan(net_deltas, earlier=sum_before("net"))
        .groupBy(key)
        .agg(
            F.sum("starts").alias("vehicles"),
            F.max(active_count).alias("peak_vehicles"),
            F.timestamp_seconds(F.min(F.when(active_count > 1, F.col("at")))).alias(
                "first_overlap_at"
            ),
        )
        .filter(F.col("peak_vehicles") > 1)
    )


def refresh_staleness(
    checkpoints: DataFrame, vehicles: DataFrame, job_name: str, interval: timedelta
) -> DataFrame:
    """For each job run, report the scheduled runs missed before it, the pending update count and the maximum lag.

    Only each vehicle's latest update is counted.
    """
    runs = checkpoints.filter(F.col("job_name") == job_name).select(
        F.col("updated_at").alias("run_at")
    )
    updates = vehicles.select(
        F.timestamp_seconds(set_epoch("updated_at")).alias("at")
    ).dropna()
    # Updates have a null ``run_at``, so they sort before a run with the same timestamp.
    events = updates.unionByName(
        runs.withColumn("at", F.col("run_at")), allowMissingColumns=True
    )
    timeline = OrderedGroups.of(events, [], ["at", "run_at"]).scan(
        events.groupBy("at", "run_at").count(),
        next_run=following("run_at"),
        last_run=previous("run_at"),
    )
    is_update = F.isnull("run_at")
    run_stats = timeline.groupBy(F.coalesce("run_at", "next_run").alias("run")).agg(
        F.max("last_run").alias("last_run"),
        F.sum(F.when(is_update, F.col("count")).otherwise(0)).alias("vehicles"),
        F.min(F.when(is_update, F.col("at"))).alias("first_edit"),
    )
    interval_seconds = int(interval.total_seconds())
    missed_slots = (
        time_bucket("run", interval_seconds)
        - time_bucket("last_run", interval_seconds)
        - 1
    )
    return run_stats.filter(F.isnotnull("run")).select(
        F.col("run").alias("run_at"),
        F.greatest(missed_slots, F.lit(0)).alias("missed_slots"),
        "vehicles",
        (F.unix_seconds("run") - F.unix_seconds("first_edit")).alias(
            "max_wait_seconds"
        ),
    )

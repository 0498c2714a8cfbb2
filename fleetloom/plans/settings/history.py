"""Queries over the full settings history, rather than only each device's current version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.config import DEFAULT_THRESHOLD
from fleetloom.functions.json_values import (
    parse_tagged_members,
    tagged_json_type,
    strip_tag,
)
from fleetloom.functions.times import epoch_to_timestamp
from fleetloom.operators.cleaning import fill_default
from fleetloom.operators.joins import lookup, semi_join
from fleetloom.operators.ordered import OrderedGroups, following, previous, sum_after
from fleetloom.operators.ranking import sortable_keys
from fleetloom.operators.temporal import last_event_before
from fleetloom.plans.settings.thresholds import latest_version_agg, with_threshold
from fleetloom.storage import materialize

_VERSION_KEYS = ["uniqueid", "updated_at"]


def build_threshold_timeline(
    settings: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the effective threshold per device and ``updated_at``, using ``default`` if missing or unreadable.

    Versions are parsed before the shuffle to avoid shuffling the raw JSON. That text is the final tie-breaker, and is
    fetched only for keys whose tied versions have conflicting thresholds. The result is materialized.
    """

    def parse_thresholds(versions: DataFrame) -> DataFrame:
        return fill_default(with_threshold(versions), {"overall_threshold": default})

    def min_among_earliest_created(value: Column) -> Column:
        return F.min(
            F.struct(F.isnull("created_at"), "created_at", value.alias("value"))
        )["value"]

    keyed_versions = settings.dropna(subset=_VERSION_KEYS)
    threshold = F.col("overall_threshold")
    min_threshold = min_among_earliest_created(threshold)
    max_threshold = -min_among_earliest_created(-threshold)
    timeline = parse_thresholds(keyed_versions).groupBy(
        *sortable_keys(settings, _VERSION_KEYS)
    )
    timeline = timeline.agg(
        F.when(min_threshold == max_threshold, min_threshold).alias("overall_threshold")
    )
    timeline = materialize(timeline.select(*_VERSION_KEYS, threshold), "thresholds")
    ties = semi_join(
        keyed_versions, timeline.filter(threshold.isNull()), _VERSION_KEYS
    ).groupBy(*_VERSION_KEYS)
    resolved_ties = parse_thresholds(
        ties.agg(latest_version_agg()["algo_params"].alias("algo_params"))
    ).select(*_VERSION_KEYS, threshold)
    return timeline.filter(threshold.isNotNull()).unionByName(
        materialize(resolved_ties, "ties")
    )


def build_validity_periods(
    settings: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Merge each device's consecutive versions with the same threshold into validity periods (SCD Type 2)."""
    timeline = build_threshold_timeline(settings, default)
    device_groups = OrderedGroups.of(timeline, ["uniqueid"], ["updated_at"])
    period_starts = device_groups.scan(
        timeline, before=previous("overall_threshold"), later=sum_after(F.lit(1))
    ).filter(~F.col("overall_threshold").eqNullSafe(F.col("before")))
    return device_groups.scan(
        device_groups.settled(period_starts),
        next_start=following(F.struct("updated_at", "later")),
    ).select(
        "uniqueid",
        F.col("updated_at").alias("valid_from"),
        F.col("next_start.updated_at").alias("valid_to"),
        "overall_threshold",
        (F.col("later") - F.coalesce("next_start.later", F.lit(-1))).alias("versions"),
    )


def get_thresholds_as_of_changes(
    changes: DataFrame, settings: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """As-of join each distinct vehicle change to the threshold in effect on its device at the time of the change."""
    change_events = changes.select(
        "change_id",
        "entity_id",
        F.col("device_unique_id_fk").alias("uniqueid"),
        epoch_to_timestamp("updated_at").alias("changed_at"),
    )
    settings_events = settings.withColumnRenamed("updated_at", "changed_at")
    change_events = last_event_before(
        change_events, settings_events, ["uniqueid"], "changed_at"
    ).withColumnRenamed("last_event_at", "updated_at")
    change_events = materialize(change_events.distinct(), "edits")
    # The as-of join reads only keys and timestamps. JSON is fetched and parsed only for the matched versions.
    matched_versions = materialize(
        lookup(
            settings,
            change_events.select(*_VERSION_KEYS).distinct(),
            _VERSION_KEYS,
            "inner",
        ),
        "versions",
    )
    return lookup(
        change_events,
        build_threshold_timeline(matched_versions, default),
        _VERSION_KEYS,
    ).select(
        "change_id",
        "entity_id",
        "changed_at",
        F.col("updated_at").alias("settings_at"),
        F.coalesce("overall_threshold", F.lit(default)).alias("overall_threshold"),
    )


def summarize_json_keys(settings: DataFrame) -> DataFrame:
    """Profile the top-level JSON keys, their value types and first and last seen times, to detect schema drift."""
    last_key_position = F.size("last_first") - F.array_position(
        "last_first", F.col("key")
    )
    return (
        settings.withColumn("members", parse_tagged_members("algo_params"))
        .withColumn("last_first", F.reverse(F.map_keys("members")))
        .select("uniqueid", "updated_at", "last_first", F.posexplode_outer("members"))
        # With plain equality, Spark would push down a filter for malformed documents and parse each one again.
        .filter(F.isnotnull("pos") & F.col("pos").eqNullSafe(last_key_position))
        .groupBy(
            strip_tag("key").alias("json_key"),
            tagged_json_type("value").alias("value_type"),
        )
        .agg(
            F.count("*").alias("versions"),
            F.count_distinct("uniqueid").alias("devices"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
        )
    )

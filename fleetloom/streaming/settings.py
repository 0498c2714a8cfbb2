"""Streaming jobs that maintain tables from the device settings feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetloom.config import DEFAULT_THRESHOLD
from fleetloom.functions.times import MICROS_PER_SECOND, set_epoch, time_bucket
from fleetloom.operators.joins import semi_join
from fleetloom.operators.ranges import KeyRanges
from fleetloom.operators.temporal import events_within
from fleetloom.plans.changes.merge import is_delete
from fleetloom.plans.profiles.links import DEVICE_KEY
from fleetloom.plans.settings.thresholds import latest_version_agg, with_threshold
from fleetloom.plans.vehicles import is_activated
from fleetloom.sinks.published import PublishedTable
from fleetloom.storage import materialized, materialized_apart
from fleetloom.streaming.batches import apply_batches


def maintain_thresholds(
    settings: DataFrame,
    target: PublishedTable,
    checkpoint_dir: str,
    default: float = DEFAULT_THRESHOLD,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain each device's current threshold. Only the latest version per device is kept in state and parsed."""
    latest_df = settings.groupBy("uniqueid").agg(
        latest_version_agg().alias("winner"), F.count("*").alias("versions")
    )

    def upsert_batch(batch_df: DataFrame, _batch_name: str) -> None:
        thresholds_df = with_threshold(
            batch_df.select("uniqueid", "winner.*", "versions")
        ).select(
            "uniqueid",
            "updated_at",
            F.coalesce("overall_threshold", F.lit(default)).alias("overall_threshold"),
            F.isnull("overall_threshold").alias("is_default"),
            "versions",
        )
        target.upsert(thresholds_df, ["uniqueid"])

    return apply_batches(latest_df, checkpoint_dir, upsert_batch, every, [target])


def monitor_writes(
    settings: DataFrame,
    target: PublishedTable,
    checkpoint_dir: str,
    length: str = "24 hours",
    slide: str = "12 hours",
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain volume and data quality metrics for settings writes per sliding window. State is one row per window."""
    windowed_df = (
        with_threshold(settings)
        .groupBy(F.window("updated_at", length, slide))
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.isnull("uniqueid")).alias("without_device"),
            F.count_if(F.isnull("overall_threshold")).alias("without_threshold"),
            F.avg("overall_threshold").alias("mean_threshold"),
        )
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    metrics_df = windowed_df.select(*bounds, *windowed_df.columns[1:])
    return apply_batches(
        metrics_df,
        checkpoint_dir,
        lambda df, _: target.upsert(df, ["window_start"]),
        every,
        [target],
    )


def maintain_sessions(
    settings: DataFrame,
    target: PublishedTable,
    checkpoint_dir: str,
    gap: timedelta = timedelta(minutes=30),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Sessionize each device's settings edits, starting a new tuning session when inactivity exceeds ``gap``.

    Edits in the same ``gap``-sized time bucket always share a session, so each batch is pre-aggregated by bucket
    before merging with the stored sessions. Work per device is thus bounded by the batch's time range, not its
    edit count. Only sessions around that range are read, and only those that gain a new edit are replaced.
    """
    gap_seconds = int(gap.total_seconds())
    key_columns = ["uniqueid", "first_edit_at"]
    target.order_by = "first_edit_at"

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        if target.has_batch(batch_name):
            return
        buckets_df = batch_df.groupBy(
            "uniqueid", time_bucket("updated_at", gap_seconds).alias("slot")
        ).agg(
            F.min("updated_at").alias("first_edit_at"),
            F.max("updated_at").alias("last_edit_at"),
            F.count("*").alias("edits"),
        )
        with materialized(target.spark, buckets_df, "slots") as spans_df:
            if target.exists():
                time_ranges = KeyRanges(
                    spans_df, "first_edit_at", before=gap, after=2 * gap
                )
                existing_df = time_ranges.narrow(
                    target.read(), "first_edit_at", "last_edit_at"
                )
                spans_df = spans_df.unionByName(
                    semi_join(existing_df, spans_df, ["uniqueid"], ()),
                    allowMissingColumns=True,
                )
            with materialized(
                target.spark, _get_updated_session_spans(spans_df, gap_seconds), "spans"
            ) as updated_spans_df:
                sessions_df = updated_spans_df.groupBy("uniqueid", "session").agg(
                    F.min("first_edit_at").alias("first_edit_at"),
                    F.max("last_edit_at").alias("last_edit_at"),
                    F.sum("edits").alias("edits"),
                )
                target.upsert(
                    sessions_df.drop("session"),
                    key_columns,
                    touched=updated_spans_df,
                    batch=batch_name,
                )

    return apply_batches(
        settings.select("uniqueid", "updated_at").dropna(),
        checkpoint_dir,
        upsert_batch,
        every,
        [target],
    )


def _get_updated_session_spans(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign each span a per-device ``session`` number and keep sessions with a new span (non-null ``slot``)."""
    device_window = Window.partitionBy("uniqueid").orderBy("first_edit_at")
    previous_edit_at = F.max("last_edit_at").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("first_edit_at") - F.unix_micros(previous_edit_at)
    return (
        spans_df.withColumn("starts", idle_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("starts").over(device_window))
        .withColumn(
            "new_spans", F.count("slot").over(Window.partitionBy("uniqueid", "session"))
        )
        .filter(F.col("new_spans") > 0)
    )


def match_edits_to_settings(
    changes: DataFrame,
    settings: DataFrame,
    matches_table: PublishedTable,
    writes_table: PublishedTable,
    checkpoint_dir: str,
    match_window: timedelta = timedelta(hours=24),
    every: timedelta | None = None,
) -> StreamingQuery:
    """For each edit to an activated vehicle, count its device's settings writes in the following ``match_window``.

    ``writes_table`` stores the settings write timestamps per device. A stream-stream join would require a
    watermark to emit unmatched edits, and would pair every edit of a high-volume device with each of its writes.
    Each batch scans both tables once, limited to the time ranges that its records can affect.
    """
    matches_table.order_by = writes_table.order_by = "changed_at"
    edits_df = changes.filter(~is_delete() & is_activated()).select(
        "change_id",
        "entity_id",
        DEVICE_KEY,
        F.timestamp_seconds(set_epoch("updated_at")).alias("changed_at"),
    )
    writes_df = settings.select(
        F.col("uniqueid").alias(DEVICE_KEY), F.col("updated_at").alias("changed_at")
    )
    events_df = edits_df.dropna().unionByName(
        writes_df.dropna(), allowMissingColumns=True
    )
    bucket = time_bucket("changed_at", int(match_window.total_seconds()))

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        counts_df = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("events")
        )
        with materialized_apart(
            matches_table.spark, counts_df, F.isnull("change_id"), "arrivals"
        ) as (new_writes_df, new_edits_df):
            new_writes_df, affected_edits_df = new_writes_df.select(
                DEVICE_KEY, "changed_at", "events"
            ), new_edits_df.drop("events")
            if not writes_table.has_batch(batch_name):
                writes_table.append(new_writes_df, batch=batch_name)
            if matches_table.exists():
                time_ranges = KeyRanges(
                    _get_time_bucket_bounds(new_writes_df, bucket),
                    "changed_at",
                    before=match_window,
                )
                existing_edits_df = time_ranges.narrow(
                    matches_table.read().select(*affected_edits_df.columns)
                )
                affected_edits_df = affected_edits_df.unionByName(
                    _filter_by_time_buckets(
                        existing_edits_df, new_writes_df, bucket, -1
                    )
                ).distinct()
            with materialized(
                matches_table.spark, affected_edits_df, "edits"
            ) as affected_edits_df:
                pruned_writes_df = KeyRanges(
                    affected_edits_df, "changed_at", after=match_window
                ).narrow(writes_table.read())
                with materialized(
                    matches_table.spark,
                    _filter_by_time_buckets(
                        pruned_writes_df, affected_edits_df, bucket, 1
                    ),
                    "nearby",
                ) as candidates_df:
                    matched_df = events_within(
                        affected_edits_df,
                        candidates_df,
                        [DEVICE_KEY],
                        "changed_at",
                        match_window,
                    )
                    updates_df = matched_df.withColumnsRenamed(
                        {"events": "matches", "first_event_at": "first_settings_at"}
                    )
                    matches_table.upsert(updates_df, ["change_id"])

    return apply_batches(
        events_df, checkpoint_dir, upsert_batch, every, [matches_table, writes_table]
    )


def _get_time_bucket_bounds(df: DataFrame, bucket: Column) -> DataFrame:
    """Return the min and max ``changed_at`` per bucket. Padded by one bucket width, they cover all times in between."""
    bounds_df = df.groupBy(bucket).agg(
        F.array(F.min("changed_at"), F.max("changed_at")).alias("ends")
    )
    return bounds_df.select(F.explode("ends").alias("changed_at"))


def _filter_by_time_buckets(
    df: DataFrame, reference_df: DataFrame, bucket: Column, offset: int
) -> DataFrame:
    """Keep rows that share a device with a ``reference_df`` row and fall in its bucket or that bucket + ``offset``."""
    join_keys_df = reference_df.select(
        DEVICE_KEY, F.explode(F.array(bucket, bucket + offset)).alias("slot")
    )
    # Skip hot key detection: it would cost two extra scans, and AQE already handles skew in this join.
    return semi_join(
        df.withColumn("slot", bucket), join_keys_df, [DEVICE_KEY, "slot"], hot_keys=()
    ).drop("slot")

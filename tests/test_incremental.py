"""Tests that micro-batch cost scales with batch size and that results do not depend on batch boundaries."""

from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetloom.errors import SourceError
from fleetloom.functions.times import time_bucket
from fleetloom.operators import skew
from fleetloom.operators.ranges import KeyRanges, cluster_by_key
from fleetloom.plans.defaults import PROFILE_CONFIG
from fleetloom.plans.profiles.layout import read_profile_sources
from fleetloom.sinks.published import PublishedTable
from fleetloom.sources.feeds import read_feed
from fleetloom.sources.schemas import SCHEMAS
from fleetloom.storage import materialize
from fleetloom.streaming import batches, settings, vehicles
from tests.small_fleet import build_small_fleet
from tests.support import (
    get_parquet_mtimes,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    build_source_df,
    build_source_table,
    utc,
    write_extracts,
)

NOON = utc("2026-07-01 12:00")


class MicroBatchSource:
    """A file-based streaming source that emits one micro-batch per `deliver` call."""

    def __init__(self, spark, base_dir, table_name):
        self._table = table_name
        self._folder = base_dir / table_name
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_feed(
            spark, str(self._folder), SCHEMAS[table_name], files_per_batch=1
        )

    def deliver(self, rows):
        pq.write_table(
            build_source_table(self._table, rows),
            self._folder / f"{next(self._numbers)}.parquet",
        )


@pytest.fixture
def changes(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, "entity_changes")


@pytest.fixture
def versions(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, "vehicle_algo_details")


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: PublishedTable(spark, tmp_path / name)


@pytest.fixture
def rows_read(monkeypatch, large_inputs):
    """Record the number of rows left after each key range pruning call."""
    original_narrow, row_counts = KeyRanges.narrow, []

    def narrow_spy(*args):
        pruned_df = original_narrow(*args)
        row_counts.append(pruned_df.count())
        return pruned_df

    monkeypatch.setattr(KeyRanges, "narrow", narrow_spy)
    return row_counts


@pytest.mark.parametrize("key", ["id", "time"])
def test_key_ranges_cover_batch_and_are_pushed_down(spark, large_inputs, key):
    stored_df = materialize(
        cluster_by_key(
            spark.range(100_000).withColumn("time", F.timestamp_seconds("id")), key
        )
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        pruned_df = KeyRanges(stored_df.filter("id IN (7, 90000)"), key).narrow(
            stored_df
        )
        assert f"GreaterThanOrEqual({key}," in get_physical_plan(pruned_df)
    assert collect_sorted_rows(pruned_df.select("id")) == [(7,), (90000,)]
    sparse_df = stored_df.filter("id % 97 = 0")
    assert sparse_df.exceptAll(KeyRanges(sparse_df, key).narrow(stored_df)).isEmpty()


def test_single_edit_reads_and_rewrites_only_affected_session(
    spark, tmp_path, versions, table, rows_read
):
    target = table("sessions")

    def run_batch(*timestamps):
        versions.deliver([{"uniqueid": "d", "updated_at": ts} for ts in timestamps])
        settings.maintain_sessions(
            versions.stream, target, str(tmp_path / "progress")
        ).awaitTermination()

    run_batch(*[NOON + timedelta(days=day) for day in range(30)])
    mtimes_before = get_parquet_mtimes(target.path)
    run_batch(NOON - timedelta(minutes=30))
    new_files = [
        str(path)
        for path in get_parquet_mtimes(target.path).keys() - mtimes_before.keys()
        if path.parent.name == "rows"
    ]
    assert collect_sorted_rows(spark.read.parquet(*new_files)) == [
        ("d", NOON - timedelta(minutes=30), NOON, 2)
    ]
    assert (rows_read, target.count()) == ([1], 30)


def test_single_write_reads_only_edits_and_writes_in_its_time_window(
    tmp_path, changes, versions, table, rows_read
):
    matches = table("matches")
    days = [NOON + timedelta(days=3 * n) for n in range(20)]
    active_edit = {
        "op": "update",
        "entity_id": 1,
        "status": 1,
        "device_unique_id_fk": "d",
    }

    def run_batch(*timestamps):
        versions.deliver([{"uniqueid": "d", "updated_at": ts} for ts in timestamps])
        streams = (changes.stream, versions.stream)
        checkpoint_dir = str(tmp_path / "progress")
        settings.match_edits_to_settings(
            *streams, matches, table("writes"), checkpoint_dir
        ).awaitTermination()

    changes.deliver(
        [
            {"change_id": n, "updated_at": int(ts.timestamp()), **active_edit}
            for n, ts in enumerate(days)
        ]
    )
    run_batch(*days)
    rows_read.clear()
    run_batch(days[5] + timedelta(hours=24))
    assert rows_read == [1, 2]
    assert collect_sorted_rows(
        matches.read().filter("matches > 1").select("change_id")
    ) == [(5,)]


def test_batch_reads_stored_writes_in_single_job(
    spark, large_inputs, tmp_path, changes, versions, table, monkeypatch
):
    matches = table("matches")
    writes = table("writes")
    recorded_actions = []

    def spy_on_action(cls, method, get_df):
        original_action = getattr(cls, method)

        def action_spy(instance, *args, **kwargs):
            if any(writes.path in path for path in get_df(instance).inputFiles()):
                recorded_actions.append(method)
            return original_action(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method, action_spy)

    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for method in ("count", "collect", "approxQuantile"):
        spy_on_action(type(spark.range(0)), method, lambda df: df)
    edit = {
        "op": "update",
        "entity_id": 1,
        "status": 1,
        "updated_at": int(NOON.timestamp()),
    }
    devices = ["busy", "quiet", None]
    changes.deliver(
        [
            {"change_id": n, "device_unique_id_fk": device, **edit}
            for n, device in enumerate(devices)
        ]
        * 2
    )
    timestamps = [None, NOON, *(NOON + timedelta(hours=n) for n in range(-30, 60))]
    versions.deliver(
        [
            {"uniqueid": device, "updated_at": ts}
            for device in ("busy", None)
            for ts in timestamps
        ]
    )
    streams = changes.stream, versions.stream
    settings.match_edits_to_settings(
        *streams, matches, writes, str(tmp_path / "progress")
    ).awaitTermination()
    assert collect_sorted_rows(matches.read()) == [
        (0, 1, "busy", NOON, 26, NOON),
        (1, 1, "quiet", NOON, 0, None),
    ]
    assert recorded_actions == ["parquet"]


def test_skewed_device_writes_are_split_across_tasks(spark, large_inputs, tmp_path):
    device = (
        F.when(F.col("id") % 2 == 0, "busy")
        .otherwise(F.col("id").cast("string"))
        .alias("device_unique_id_fk")
    )
    writes_df = spark.range(0, 40_000, 1, 16).select(
        device, F.timestamp_seconds("id").alias("changed_at")
    )
    small_partition_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with session_settings(spark, small_partition_settings):
        filtered_df = settings._filter_by_time_buckets(
            writes_df, writes_df, time_bucket("changed_at", 24 * 60 * 60), 1
        )
        filtered_df.write.parquet(str(tmp_path / "nearby"))
    rows_per_task = [
        pq.read_metadata(path).num_rows
        for path in get_parquet_mtimes(tmp_path / "nearby")
    ]
    assert sum(rows_per_task) == 40_000 and max(rows_per_task) < 0.2 * 40_000


def test_single_change_reads_only_affected_vehicle(
    spark, tmp_path, changes, table, rows_read
):
    fleet_df = build_source_df(
        spark,
        "entities",
        [{"entity_id": n, "client_login_id": n, "status": 1} for n in range(500)],
    )
    steps = table("steps")
    counts = table("counts")
    applied = table("applied")
    changes.deliver(
        [
            {
                "change_id": 1,
                "op": "update",
                "entity_id": 7,
                "client_login_id": 7,
                "status": 0,
            }
        ]
    )
    vehicles.track_status(
        changes.stream, fleet_df, steps, str(tmp_path / "one")
    ).awaitTermination()
    vehicles.maintain_client_counts(
        changes.stream, fleet_df, counts, applied, str(tmp_path / "two")
    ).awaitTermination()
    assert rows_read == [1, 1, 1]
    assert collect_sorted_rows(vehicles.status_transitions(steps)) == [(1, 7, 7, 1, 0)]
    assert collect_sorted_rows(counts.read().filter("activated = 0")) == [(7, 1, 0)]


def test_stream_compacts_table_so_reads_need_no_join(
    tmp_path, versions, table, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACT_EVERY_BATCHES", 2)
    target = table("thresholds")
    for day in range(2):
        versions.deliver([{"uniqueid": "d", "updated_at": NOON + timedelta(days=day)}])
    settings.maintain_thresholds(
        versions.stream, target, str(tmp_path / "progress")
    ).awaitTermination()
    assert "Exchange" not in get_physical_plan(target.read())
    assert collect_sorted_rows(target.read().select("versions")) == [(2,)]


def change(change_id, entity_id, **overrides):
    return {
        "change_id": change_id,
        "op": "update",
        "entity_id": entity_id,
        "client_login_id": 10,
        **overrides,
    }


INVALID_CHANGES = [
    change(1, 1, manufacturing_year=2019.5),
    change(2, 2, device_unique_id_fk="garbled"),
]
CORRECTED_CHANGES = [
    change(3, 1, manufacturing_year=2019.0),
    change(4, 2, device_unique_id_fk="unknown"),
]


@pytest.fixture
def follow(spark, tmp_path, changes, table):
    fleet = build_small_fleet()
    fleet["vehicle_algo_details"].append(
        {"uniqueid": "garbled", "algo_params": '{"overallThreshold": "high"}'}
    )
    sources = read_profile_sources(
        spark, write_extracts(tmp_path / "extracts", **fleet)
    )
    target = table("profile")

    def run_batches(*micro_batches):
        for rows in micro_batches:
            changes.deliver(rows)
        vehicles.maintain_profile(
            changes.stream, sources, target, PROFILE_CONFIG, f"{tmp_path}/progress"
        ).awaitTermination()
        return target

    return run_batches


def assert_corrections_applied(target):
    vehicles.require_empty_quarantine(target)
    profile_df = (
        target.read()
        .filter("entity_id < 3")
        .select("entity_id", "manufacturing_year", "overall_threshold")
    )
    assert collect_sorted_rows(profile_df) == [
        (1, 2019, 3.0),
        (1, 2019, 3.0),
        (2, None, 12.0),
    ]


@pytest.mark.parametrize(
    "deliveries",
    [[INVALID_CHANGES + CORRECTED_CHANGES], [CORRECTED_CHANGES, INVALID_CHANGES]],
    ids=["together", "reversed"],
)
def test_superseded_invalid_changes_are_ignored(follow, deliveries):
    assert_corrections_applied(follow(*deliveries))


def test_invalid_vehicle_is_quarantined_until_corrected(follow):
    target = follow(
        [*INVALID_CHANGES, change(9, 5, client_login_id=11, no_of_wheels=0.5)]
    )
    assert collect_sorted_rows(vehicles.get_profile_quarantine(target).read()) == [
        (1, "manufacturing_year"),
        (2, "overall_threshold"),
    ]
    assert collect_sorted_rows(target.read().select("entity_id")) == [(3,), (4,)]
    with pytest.raises(SourceError, match="has a faulty"):
        vehicles.require_empty_quarantine(target)
    assert_corrections_applied(follow(CORRECTED_CHANGES))


def test_source_skew_is_measured_once_per_stream_and_batches_read_only_their_keys(
    follow, rows_read, monkeypatch
):
    original_measure = skew._measure
    measured_files = []

    def measure_spy(df, keys):
        measured_files.extend(
            path.rsplit("/", 1)[1] for path in df.inputFiles() if "/extracts/" in path
        )
        return original_measure(df, keys)

    monkeypatch.setattr(skew, "_measure", measure_spy)
    follow(
        [change(1, 2, device_unique_id_fk="unknown")],
        [change(2, 4, device_unique_id_fk="unknown")],
    )
    table_names = (
        "client_details",
        "device_details",
        "entities",
        "fuel_calibration_detail",
        "sim_details",
    )
    assert sorted(measured_files) == [f"{name}.parquet" for name in table_names]
    # Each batch reads its own client row, plus the null-key client and threshold rows.
    assert sum(rows_read) == 2 * 3

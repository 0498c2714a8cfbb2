"""Test that streaming jobs produce exact results despite out-of-order data and a failure after each type of write."""

from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from fleetloom.plans.changes.merge import apply_changes
from fleetloom.plans.defaults import PROFILE_CONFIG
from fleetloom.plans.profiles.build import build_profile
from fleetloom.plans.profiles.layout import read_profile_sources
from fleetloom.sinks.archive import Archive
from fleetloom.sinks.published import PublishedTable
from fleetloom.sources.catalog import read_extract
from fleetloom.sources.feeds import read_feed, replay_extract
from fleetloom.sources.schemas import SCHEMAS
from fleetloom.streaming import settings, sql, vehicles
from fleetloom.streaming.batches import apply_batches
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    build_source_table,
    utc,
)


class StreamRestartHarness:
    """Feeds the edge-case tables to a streaming job in three batches, injecting failures during the second."""

    def __init__(self, spark, data_dir: str, folder: Path, monkeypatch):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.checkpoint = str(folder / "progress")
        self.changes, self.settings = map(
            self._feed, ("entity_changes", "vehicle_algo_details")
        )

    def table(self, name: str) -> PublishedTable:
        return PublishedTable(self.spark, self.folder / name)

    def run(
        self,
        start_query: Callable[[], StreamingQuery],
        *failure_points: tuple[object, str],
    ) -> None:
        self._deliver(0)
        start_query().awaitTermination()
        self._deliver(1)
        for sink, method in failure_points:
            with self.monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(sink, method, self._then_stop(getattr(sink, method)))
                start_query().awaitTermination()
        self._deliver(2)
        start_query().awaitTermination()

    def _feed(self, name: str):
        (self.folder / name).mkdir()
        return read_feed(
            self.spark, str(self.folder / name), SCHEMAS[name], files_per_batch=1
        )

    def _deliver(self, batch_index: int) -> None:
        for name in ("entity_changes", "vehicle_algo_details"):
            source_table = pq.read_table(f"{self.data_dir}/{name}.parquet")
            pq.write_table(
                source_table.take(list(range(batch_index, len(source_table), 3))),
                self.folder / name / f"{batch_index}.parquet",
            )

    @staticmethod
    def _then_stop(write: Callable) -> Callable:
        def write_then_fail(*args, **kwargs):
            write(*args, **kwargs)
            raise InterruptedError

        return write_then_fail


@pytest.fixture
def stage(spark, awkward_dir, tmp_path, monkeypatch):
    return StreamRestartHarness(spark, awkward_dir, tmp_path, monkeypatch)


def test_changes_are_ingested_exactly_once(spark, stage):
    archive = vehicles.get_change_archive(spark, str(stage.folder / "landed"))
    stage.run(
        lambda: vehicles.ingest_changes(stage.changes, archive, stage.checkpoint),
        (Archive, "add_missing"),
    )
    ingested_df = archive.read().drop("extracted_at", "extracted_on")
    assert_matches_sql(
        ingested_df,
        stage.data_dir,
        "SELECT DISTINCT * EXCLUDE (extracted_at) FROM entity_changes",
    )
    partition_df = (
        spark.read.parquet(f"{archive.path}/extracted_on=2026-07-02")
        .select("extracted_at")
        .distinct()
    )
    assert collect_sorted_rows(partition_df) == [
        (utc("2026-07-02 00:00"),),
        (utc("2026-07-02 12:00"),),
    ]


def test_streaming_profile_matches_full_refresh(spark, stage):
    sources = read_profile_sources(spark, stage.data_dir)
    target = stage.table("profile")
    stage.run(
        lambda: vehicles.maintain_profile(
            stage.changes, sources, target, PROFILE_CONFIG, stage.checkpoint
        ),
        (target, "upsert"),
    )
    merged_df = apply_changes(
        sources["entities"], read_extract(spark, stage.data_dir, "entity_changes")
    )
    expected_df = build_profile(sources | {"entities": merged_df}, PROFILE_CONFIG)
    assert collect_sorted_rows(
        target.read().drop("created_at", "updated_at")
    ) == collect_sorted_rows(expected_df.drop("created_at", "updated_at"))
    assert target.read().filter("created_at IS NULL OR updated_at IS NULL").isEmpty()


def test_transitions_are_corrected_by_late_changes(spark, stage):
    entities_df = read_extract(spark, stage.data_dir, "entities")
    history_table = stage.table("steps")
    stage.run(
        lambda: vehicles.track_status(
            stage.changes, entities_df, history_table, stage.checkpoint
        ),
        (history_table, "upsert"),
    )
    assert_matches_sql(
        vehicles.status_transitions(history_table),
        stage.data_dir,
        sql.STATUS_TRANSITIONS,
    )


def test_client_counts(spark, stage):
    entities_df = read_extract(spark, stage.data_dir, "entities")
    counts_table = stage.table("counts")
    applied_table = stage.table("applied")
    stage.run(
        lambda: vehicles.maintain_client_counts(
            stage.changes, entities_df, counts_table, applied_table, stage.checkpoint
        ),
        (counts_table, "upsert"),
        (applied_table, "upsert"),
    )
    assert_matches_sql(counts_table.read(), stage.data_dir, sql.CLIENT_VEHICLE_COUNTS)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (settings.maintain_thresholds, sql.FINAL_THRESHOLDS),
        (settings.monitor_writes, sql.WRITES_PER_WINDOW),
        (settings.maintain_sessions, sql.TUNING_SESSIONS),
    ],
    ids=["thresholds", "windows", "sessions"],
)
def test_settings_tables(stage, job, expected):
    target = stage.table("target")
    stage.run(lambda: job(stage.settings, target, stage.checkpoint), (target, "upsert"))
    assert_matches_sql(target.read(), stage.data_dir, expected)


def test_edits_join_settings_regardless_of_arrival_order(stage):
    matches_table = stage.table("matches")
    writes_table = stage.table("writes")
    stage.run(
        lambda: settings.match_edits_to_settings(
            stage.changes, stage.settings, matches_table, writes_table, stage.checkpoint
        ),
        (writes_table, "append"),
        (matches_table, "upsert"),
    )
    assert_matches_sql(matches_table.read(), stage.data_dir, sql.EDITS_WITH_SETTINGS)


def test_late_edit_merges_two_sessions_in_running_stream(stage):
    target = stage.table("sessions")
    noon = utc("2026-07-01 12:00")
    query = settings.maintain_sessions(
        stage.settings, target, stage.checkpoint, every=timedelta(seconds=1)
    )

    def ingest_and_collect_sessions(filename: str, *minute_offsets: int) -> list[tuple]:
        edits = [
            {"uniqueid": "d", "updated_at": noon + timedelta(minutes=n)}
            for n in minute_offsets
        ]
        pq.write_table(
            build_source_table("vehicle_algo_details", edits), stage.folder / filename
        )
        (stage.folder / filename).rename(
            stage.folder / "vehicle_algo_details" / filename
        )
        query.processAllAvailable()
        return collect_sorted_rows(target.read())

    try:
        assert len(ingest_and_collect_sessions("first.parquet", 0, 60)) == 2
        assert ingest_and_collect_sessions("late.parquet", 30) == [
            ("d", noon, noon + timedelta(hours=1), 3)
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("files", [1, 6])
def test_extract_is_fully_replayed_across_micro_batches(
    spark, awkward_dir, tmp_path, files
):
    changes_df = read_extract(spark, awkward_dir, "entity_changes")
    changes_df.repartition(files).write.parquet(
        str(tmp_path / "entity_changes.parquet")
    )
    stream_df = replay_extract(spark, str(tmp_path), "entity_changes")
    batch_sizes = []
    apply_batches(
        stream_df,
        str(tmp_path / "progress"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (3, changes_df.count())

"""Test that sinks commit atomically, retain the expected rows and never delete pre-existing files."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from fleetloom.errors import ConfigError, SinkError
from fleetloom.sinks import published
from fleetloom.sinks.archive import Archive
from fleetloom.sinks.published import PublishedTable
from fleetloom.storage import materialized, get_shared_folder
from tests.support import (
    get_parquet_mtimes,
    inject_task_failure,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, tmp_path):
    return PublishedTable(spark, tmp_path / "table")


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value string").coalesce(
        1
    )


def test_unpublished_table_cannot_be_read(table):
    assert not table.exists()
    with pytest.raises(SinkError, match="No table"):
        table.read()


def test_reader_keeps_snapshot_when_table_is_replaced(table, frame):
    table.replace(frame((1, "old")))
    snapshot_df = table.read()
    table.replace(frame((2, "new")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "old")],
        [(2, "new")],
    )
    [superseded_folder] = table.unused_folders()
    assert get_parquet_mtimes(superseded_folder)


@pytest.mark.parametrize("load", ["replace", "append", "upsert"])
def test_failed_load_leaves_rows_and_files_unchanged(table, frame, load):
    table.replace(frame((1, "old")))
    original_mtimes = get_parquet_mtimes(table.path)
    with pytest.raises(PySparkException, match="task lost"):
        getattr(table, load)(
            inject_task_failure(frame((1, "new"), (2, "new")), "key", 2),
            *[["key"]] * (load == "upsert"),
        )
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    assert get_parquet_mtimes(table.path) == original_mtimes


def test_uncommitted_files_are_not_visible_to_readers(table, frame):
    table.replace(frame((1, "old")))
    frame((2, "half")).write.parquet(f"{table.path}/loads/load-killed/rows")
    Path(table.path, "versions", "_killed.draft").write_text('{"number": 2, "sch')
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(frame((3, "next")))
    assert collect_sorted_rows(table.read()) == [(3, "next")]


def test_concurrent_write_conflict_rejects_later_commit(
    spark, table, frame, monkeypatch
):
    table.replace(frame((1, "old")))
    original_write = table._write

    def write_after_concurrent_commit(*args):
        PublishedTable(spark, table.path).replace(frame((2, "faster")))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(SinkError, match="Another writer"):
        table.append(frame((3, "slower")))
    assert collect_sorted_rows(table.read()) == [(2, "faster")]


def test_partition_overwrite_is_isolated_and_reads_prune_partitions(table, frame):
    table.replace(frame((1, "a"), (2, "b"), (None, "c"), (3, "d")), partition_by="key")
    original_mtimes = get_parquet_mtimes(table.path)
    table.replace_partition(frame((1, "first")), 1)
    table.replace_partition(frame((None, "null")), None)
    table.replace_partition(frame((1, "second")), 1)
    assert "PartitionFilters: []" not in get_physical_plan(
        table.read().filter("key = 2")
    )
    table.replace_partition(frame(), 3)
    assert collect_sorted_rows(table.read()) == [
        (None, "null"),
        (1, "second"),
        (2, "b"),
    ]
    assert original_mtimes.items() <= get_parquet_mtimes(table.path).items()
    with pytest.raises(PySparkException, match="outside partition 1"):
        table.replace_partition(frame((2, "stray")), 1)


def test_upserts_and_appends_match_reference_before_and_after_compaction(
    table, frame, monkeypatch
):
    monkeypatch.setattr(published, "MAX_INCREMENTS", 3)
    rng, keys = random.Random(7), [None, *range(7)]
    expected = [(key, "base") for key in keys]
    table.replace(frame(*expected))
    base_files = get_parquet_mtimes(table.path)
    for step in range(10):
        affected_keys = rng.sample(keys, 2)
        rows = [(affected_keys[0], f"step {step}")] * rng.randint(1, 2)
        if step % 3 == 0:
            table.append(frame(*rows))
            affected_keys = []
        elif step % 3 == 1:
            table.upsert(
                frame(*rows),
                ["key"],
                touched=frame(*[(key, "") for key in affected_keys]),
            )
        else:
            table.upsert(frame(*rows), ["key"])
            affected_keys = affected_keys[:1]
        expected = [row for row in expected if row[0] not in affected_keys] + rows
        assert collect_sorted_rows(table.read()) == collect_sorted_rows(
            frame(*expected)
        )
    assert {f"file://{path}" for path in base_files} <= set(table.read().inputFiles())
    table.compact()
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(frame(*expected))
    assert "Join" not in get_physical_plan(table.read())


def test_incremental_writes_must_match_table_keys_schema_and_partitioning(
    spark, table, frame
):
    table.replace(frame((1, "a")))
    table.upsert(frame((1, "b")), ["key"], batch="first")
    assert table.has_batch("first") and not table.has_batch("second")
    with pytest.raises(SinkError, match="keyed by key"):
        table.upsert(frame((1, "c")), ["value"])
    with pytest.raises(SinkError, match="do not match .*: value"):
        table.append(spark.createDataFrame([(1, 2)], "key int, value int"))
    with pytest.raises(SinkError, match="not partitioned"):
        table.replace_partition(frame((1, "c")), 1)


def test_archive_deduplicates_overlapping_batches(spark, tmp_path):
    rows = [
        (1, None),
        (2, date(2026, 7, 1)),
        (None, date(2026, 7, 1)),
        (3, date(2026, 7, 2)),
    ]
    source_df = spark.createDataFrame(rows, "key int, day date")
    archive = Archive(
        spark, str(tmp_path / "archive"), source_df.schema, ["key"], "day"
    )
    assert archive.read().isEmpty()
    for batch_df in (
        source_df.filter("day IS NULL"),
        source_df.filter("key < 3"),
        source_df,
        source_df.filter("key = 1"),
    ):
        archive.add_missing(batch_df)
    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(source_df)
    assert collect_sorted_rows(
        spark.read.parquet(f"{archive.path}/day=2026-07-02")
    ) == [(3,)]


def test_archive_does_not_commit_temporary_files_from_aborted_append(spark, tmp_path):
    df = spark.createDataFrame([(1, date(2026, 7, 1))], "key int, day date")
    df.write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_202607010000_0001_m_000000"),
        partitionBy="day",
    )
    archive = Archive(spark, str(tmp_path), df.schema, ["key"], "day")
    archive.add_missing(df)
    assert collect_sorted_rows(archive.read()) == collect_sorted_rows(df)


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(spark, spark.range(3)) as df:
        files = [Path(name.removeprefix("file://")) for name in df.inputFiles()]
        shared_folder = get_shared_folder(spark).path.removeprefix("file:")
        assert files and all(path.is_relative_to(shared_folder) for path in files)
    assert not any(path.exists() for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

"""Test the persisted output of jobs that maintain tables, including after reruns and failures."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetloom.plans.changes.merge import VehicleStore
from fleetloom.plans.cleaning.values import validate_and_load_integers
from fleetloom.plans.settings.thresholds import get_current_settings
from fleetloom.plans.settings.upkeep import (
    compact_history,
    load_typed_settings,
    get_settings_archive,
)
from fleetloom.plans.sql import MERGED_VEHICLES
from fleetloom.sinks.published import PublishedTable
from fleetloom.sources.catalog import read_extract
from tests.awkward import MALFORMED_SETTINGS
from tests.support import (
    assert_matches_sql,
    inject_task_failure,
    collect_sorted_rows,
    utc,
)


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: PublishedTable(spark, tmp_path / name)


def test_change_merge_is_order_independent_and_idempotent(spark, awkward_dir, table):
    changes_df = read_extract(spark, awkward_dir, "entity_changes")
    store = VehicleStore(table("vehicles"))
    store.reset(read_extract(spark, awkward_dir, "entities"))
    with pytest.raises(PySparkException, match="task lost"):
        store.merge(inject_task_failure(changes_df, "change_id", 77))
    assert_matches_sql(store.read(), awkward_dir, "FROM entities")

    change_ids = random.Random(8).sample(range(1, 151), 150)
    for batch in (
        change_ids[:50],
        change_ids[50:100],
        change_ids[100:],
        change_ids[:50],
    ):
        store.merge(changes_df.filter(F.col("change_id").isin(batch)))
        if batch == change_ids[50:100]:
            store.table.compact()
    assert_matches_sql(store.read(), awkward_dir, f"FROM {MERGED_VEHICLES}")


def test_quarantined_numbers_keep_their_original_values(spark, table):
    df = spark.createDataFrame(
        [(1, 2019.0, None), (2, 2019.5, 4.0)], "id int, year double, wheels double"
    )
    valid_table = table("accepted")
    quarantine_table = table("quarantine")
    with pytest.raises(PySparkException, match="year is not a whole"):
        validate_and_load_integers(
            df, ["year", "wheels"], valid_table, quarantine_table, strict=True
        )
    assert not valid_table.exists() and not quarantine_table.exists()
    validate_and_load_integers(df, ["year", "wheels"], valid_table, quarantine_table)
    assert valid_table.read().dtypes == [
        ("id", "int"),
        ("year", "bigint"),
        ("wheels", "bigint"),
    ]
    assert collect_sorted_rows(valid_table.read()) == [(1, 2019, None)]
    assert collect_sorted_rows(quarantine_table.read()) == [(2, 2019.5, 4.0, "year")]


def test_quarantined_settings_keep_their_original_text(spark, awkward_dir, table):
    settings_df = read_extract(spark, awkward_dir, "vehicle_algo_details")
    typed_table = table("typed")
    quarantine_table = table("bad")
    load_typed_settings(settings_df, typed_table, quarantine_table)
    malformed_df = settings_df.filter(F.col("algo_params").isin(MALFORMED_SETTINGS))
    assert collect_sorted_rows(
        quarantine_table.read().select(settings_df.columns)
    ) == collect_sorted_rows(malformed_df)
    assert typed_table.count() + quarantine_table.count() == settings_df.count()


def test_repeated_and_incremental_compaction_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, table, tmp_path
):
    settings_df = read_extract(spark, awkward_dir, "vehicle_algo_details")
    history_table = table("history")
    archive = get_settings_archive(spark, str(tmp_path / "archive"))
    row_counts = []
    for is_incremental, cutoff in [
        (False, "2026-01-01"),
        (False, "2026-01-01"),
        (True, "2027-01-01"),
    ]:
        compact_history(
            history_table.read() if is_incremental else settings_df,
            history_table,
            archive,
            utc(cutoff),
        )
        assert collect_sorted_rows(
            history_table.read().union(archive.read().select(settings_df.columns))
        ) == collect_sorted_rows(settings_df.distinct())
        assert collect_sorted_rows(
            get_current_settings(history_table.read())
        ) == collect_sorted_rows(get_current_settings(settings_df))
        row_counts.append(history_table.count())
    assert (
        row_counts[0]
        == row_counts[1]
        > row_counts[2]
        == settings_df.select("uniqueid").distinct().count()
    )
    march_rows = collect_sorted_rows(
        spark.read.parquet(f"{archive.path}/updated_month=2026-03-01").select(
            "updated_at"
        )
    )
    assert {(updated_at.year, updated_at.month) for (updated_at,) in march_rows} == {
        (2026, 3)
    }

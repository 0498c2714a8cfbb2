"""Test which data is shuffled when building a profile."""

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import pytest
from py4j.java_gateway import JavaObject
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetloom.errors import RefreshBlockedError
from fleetloom.operators.joins import lookup, with_shared_salt
from fleetloom.plans.defaults import PROFILE_CONFIG, RUN_TIME
from fleetloom.plans.profiles.build import Fleet, build_profile, profile_rows
from fleetloom.plans.profiles.layout import read_profile_sources
from fleetloom.plans.profiles.queries import profile_publish_by_partner
from fleetloom.plans.profiles.refresh import publish_all_partners
from fleetloom.plans.profiles.sql import PARTNER_PROFILE, PROFILE_TOTALS_BY_PARTNER
from fleetloom.sinks.published import PublishedTable
from tests.small_fleet import build_small_fleet
from tests.support import (
    FIXED_PARTITIONS,
    assert_matches_sql,
    collect_sorted_rows,
    session_settings,
    write_extracts,
)


class Shuffle(NamedTuple):
    keys: str
    columns: set[str]
    rows: int


def find_shuffles(plan: JavaObject) -> Iterator[Shuffle]:
    if plan.nodeName() == "Exchange":
        row_count = plan.metrics().apply("shuffleRecordsWritten").value()
        yield Shuffle(
            plan.outputPartitioning().toString(),
            set(plan.schema().fieldNames()),
            row_count,
        )
    for n in range(plan.children().size()):
        yield from find_shuffles(plan.children().apply(n))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write extracts for 2,000 vehicles across two logins; a quarter belong to the partner and a third have no device."""
    ids = range(2000)
    tables = build_small_fleet() | {
        "entities": [
            {
                "entity_id": n,
                "client_login_id": 11 if n % 4 else 10,
                "sim_id": n,
                "device_unique_id_fk": f"d{n}" if n % 3 else None,
            }
            for n in ids
        ],
        "sim_details": [{"id": n, "service_provider_id": 40} for n in ids],
        "device_details": [
            {"unique_device_id": f"d{n}" if n else None, "device_model_id": 50}
            for n in ids
        ],
        "vehicle_algo_details": [
            {
                "uniqueid": f"d{n}" if n else None,
                "algo_params": f'{{"overallThreshold": {n}}}',
            }
            for n in ids
        ],
    }
    return write_extracts(tmp_path_factory.mktemp("fleet"), **tables)


@pytest.fixture(scope="module")
def shuffles(spark, data_dir):
    with session_settings(
        spark, FIXED_PARTITIONS | {"spark.sql.autoBroadcastJoinThreshold": "2k"}
    ):
        profile_df = build_profile(
            read_profile_sources(spark, data_dir), PROFILE_CONFIG, RUN_TIME
        )
        assert_matches_sql(profile_df, data_dir, PARTNER_PROFILE)
        return list(find_shuffles(profile_df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize(
    "columns", [{"entity_id", "client_name_client"}, {"maker_description"}]
)
def test_client_and_maker_are_shuffled_once_per_vehicle(shuffles, columns):
    assert [shuffle.rows for shuffle in shuffles if columns <= shuffle.columns] == [500]


def test_details_of_other_partners_vehicles_are_not_shuffled(shuffles):
    assert [
        shuffle.rows
        for shuffle in shuffles
        if "engine_specification" in shuffle.columns
    ] == [500]


def test_threshold_and_device_share_one_salted_shuffle(shuffles):
    [keys] = [
        shuffle.keys
        for shuffle in shuffles
        if "entity_id" in shuffle.columns and "device" in shuffle.keys
    ]
    assert "salt" in keys


def test_second_load_shuffles_only_for_client_join(
    spark, large_inputs, data_dir, monkeypatch
):
    original_replace_partition = PublishedTable.replace_partition
    plans = []

    def record_plan_and_replace(table, df, value):
        plans.append(df._jdf.queryExecution().executedPlan())
        original_replace_partition(table, df, value)

    monkeypatch.setattr(PublishedTable, "replace_partition", record_plan_and_replace)
    with session_settings(
        spark, FIXED_PARTITIONS | {"spark.sql.shuffle.partitions": "2"}
    ):
        assert_matches_sql(
            profile_publish_by_partner(spark, data_dir),
            data_dir,
            PROFILE_TOTALS_BY_PARTNER,
        )
    [plan] = plans
    shuffled_columns = {
        name for shuffle in find_shuffles(plan) for name in shuffle.columns
    }
    assert "client_name_client" in shuffled_columns
    assert not shuffled_columns & {
        "engine_specification",
        "calibration_filename",
        "sim_id",
        "device_unique_id_fk",
    }
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_shared_fleet_preserves_null_duplicate_and_hot_keys(
    spark, large_inputs, tmp_path
):
    tables = build_small_fleet()
    tables["device_details"] *= 2
    tables["fuel_calibration_detail"] += [
        {"id": n, "vehicle_id": 1 if n % 9 else None} for n in range(3, 90)
    ]
    sources = read_profile_sources(spark, write_extracts(tmp_path, **tables))
    fleet = Fleet.of(sources, PROFILE_CONFIG)
    assert (
        fleet.dimensions.calibrations.inputFiles()
        == sources["fuel_calibration_detail"].inputFiles()
    )
    dimensions = fleet.dimensions_of(PROFILE_CONFIG.partner_id)
    profile_df = profile_rows(
        fleet.vehicles, dimensions, PROFILE_CONFIG, RUN_TIME, fleet.hot, fleet.equipment
    )
    assert_matches_sql(profile_df, tmp_path, PARTNER_PROFILE)


def test_preflight_checks_block_load_from_shared_fleet(spark, tmp_path):
    # The truncated JSON is synthetic test data.
    invalid_tables = {
        "vehicle_algo_details": [{"uniqueid": "null", "algo_params": "{"}],
        "fuel_calibration_detail": [],
    }
    sources = read_profile_sources(
        spark, write_extracts(tmp_path, **build_small_fleet() | invalid_tables)
    )
    target = PublishedTable(spark, tmp_path / "profile")
    with pytest.raises(
        RefreshBlockedError,
        match="not_empty of fuel_calibration_detail.*readable_threshold",
    ):
        publish_all_partners(
            sources, target, PROFILE_CONFIG, RUN_TIME, Fleet.of(sources, PROFILE_CONFIG)
        )
    assert not target.exists()


def test_join_with_different_hot_keys_does_not_reuse_shared_salt(spark, large_inputs):
    salted_df = with_shared_salt(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], [0]
    )
    assert (
        lookup(
            salted_df, spark.range(2).toDF("key"), "key", "inner", hot_keys=[1]
        ).count()
        == 100
    )


@pytest.mark.parametrize(
    ("login", "left_out_by", "included_by"),
    [
        (11, PROFILE_CONFIG, replace(PROFILE_CONFIG, partner_id=7002)),
        (None, replace(PROFILE_CONFIG, null_keys_match=False), PROFILE_CONFIG),
    ],
)
def test_malformed_settings_fail_profile_only_for_included_vehicles(
    spark, large_inputs, tmp_path, login, left_out_by, included_by
):
    vehicles = [
        {"entity_id": 3, "client_login_id": 10},
        {"entity_id": 2, "client_login_id": login, "device_unique_id_fk": "broken"},
    ]
    # The truncated JSON is synthetic test data.
    settings = [{"uniqueid": "broken", "algo_params": "{"}]
    tables = build_small_fleet() | {
        "entities": vehicles,
        "vehicle_algo_details": settings,
    }
    sources = read_profile_sources(spark, write_extracts(tmp_path, **tables))
    assert collect_sorted_rows(
        build_profile(sources, left_out_by).select("entity_id", "overall_threshold")
    ) == [(3, 12.0)]
    with pytest.raises(PySparkException, match="current settings of device broken"):
        build_profile(sources, included_by).select("overall_threshold").collect()

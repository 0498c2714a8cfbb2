"""Test the profile refresh end to end: stored output, failure conditions and state after a failure."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from fleetloom.plans.defaults import PROFILE_CONFIG, RUN_TIME
from fleetloom.plans.profiles import queries
from fleetloom.plans.profiles.build import build_profile
from fleetloom.plans.profiles.layout import (
    PROFILE_COLUMNS,
    build_profile_catalog,
    read_profile_sources,
)
from fleetloom.plans.profiles.refresh import refresh_profile, upsert_profile
from fleetloom.plans.settings.queries import latest_device_threshold
from fleetloom.sinks.published import PublishedTable
from tests.small_fleet import build_small_fleet
from tests.support import (
    FIXED_PARTITIONS,
    get_max_partition_fraction,
    collect_sorted_rows,
    session_settings,
    write_extracts,
)

LATER = RUN_TIME + timedelta(hours=12)


@pytest.fixture
def target(spark, tmp_path):
    return PublishedTable(spark, tmp_path / "profile")


@pytest.fixture
def extracts(tmp_path):
    return write_extracts(tmp_path / "extracts", **build_small_fleet())


def count_by_load_time(target):
    return collect_sorted_rows(
        target.read().groupBy("created_at", "updated_at").count()
    )


def test_null_key_matching_can_be_disabled(spark, extracts):
    config = replace(PROFILE_CONFIG, null_keys_match=False, default_threshold=5.0)
    profile_df = build_profile(read_profile_sources(spark, extracts), config)
    assert collect_sorted_rows(
        profile_df.select("entity_id", "overall_threshold").distinct()
    ) == [(1, 8.0), (2, 5.0), (4, 5.0)]


def test_device_join_fanout_is_spread_across_partitions(spark, large_inputs, extracts):
    device_columns = {
        "unique_device_id": F.lit("unknown"),
        "device_model_id": F.lit(50).cast("long"),
    }
    sources = read_profile_sources(spark, extracts) | {
        "device_details": spark.range(0, 6400, 1, 32).withColumns(device_columns)
    }
    with session_settings(spark, FIXED_PARTITIONS):
        profile_df = build_profile(sources, PROFILE_CONFIG)
        assert profile_df.count() == 6404
        assert get_max_partition_fraction(profile_df) < 0.25


@pytest.mark.parametrize(
    ("device", "vehicle_uses_it"), [("unknown", True), ("spare", False)]
)
def test_unparseable_current_threshold_fails_dependent_jobs(
    spark, tmp_path, device, vehicle_uses_it
):
    settings = [{"uniqueid": device, "algo_params": '{"overallThreshold": "auto"}'}]
    data_dir = write_extracts(
        tmp_path, **build_small_fleet() | {"vehicle_algo_details": settings}
    )
    failing_queries = [
        latest_device_threshold,
        *[queries.vehicle_effective_threshold] * vehicle_uses_it,
    ]
    for query in failing_queries:
        with pytest.raises(
            PySparkException, match=f"current settings of device {device}"
        ):
            query(spark, data_dir).collect()
    if not vehicle_uses_it:
        assert len(queries.vehicle_effective_threshold(spark, data_dir).collect()) == 6

"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from fleetloom.plans.calibrations.queries import calibration_tanks_flatten
from fleetloom.plans.changes.queries import entity_change_merge
from fleetloom.plans.makers.queries import (
    maker_canonical_names,
    maker_token_frequencies,
)
from fleetloom.plans.profiles.queries import partner_profile
from fleetloom.plans.settings.queries import (
    approx_threshold_quantiles,
    latest_device_threshold,
    settings_history_compaction,
    settings_key_census,
    threshold_validity_periods,
)
from fleetloom.plans.steps.queries import device_thresholds
from tests.support import LARGE_INPUT_SETTINGS, get_physical_plan, session_settings

UNTRUNCATED_PLAN_SETTINGS = {
    "spark.sql.debug.maxToStringFields": "1000",
    "spark.sql.maxMetadataStringLength": "10000",
}


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    def get_query_plan(query) -> str:
        with session_settings(spark, LARGE_INPUT_SETTINGS | UNTRUNCATED_PLAN_SETTINGS):
            return get_physical_plan(query(spark, str(data_root / "sf0.01")))

    return get_query_plan


@pytest.fixture(scope="module")
def profile_plan(plan_of):
    return plan_of(partner_profile)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def test_validity_periods_parse_json_before_shuffle(plan_of, written_plans):
    result_plan = plan_of(threshold_validity_periods)
    post_parse_plan, _ = written_plans[0].split("from_json(")
    assert (
        "Exchange" in post_parse_plan
        and "algo_params" not in post_parse_plan + result_plan
    )


def test_settings_compaction_does_not_join_on_json(plan_of, written_plans):
    plan_of(settings_history_compaction)
    joins = re.findall(r"Join [^\n]*", "\n".join(written_plans))
    assert joins and not any("algo_params" in join for join in joins)


def test_merged_table_is_read_without_join_or_shuffle(plan_of):
    assert not re.search("Join|Exchange", plan_of(entity_change_merge))


def test_profile_avoids_python_udfs_nested_loop_joins_and_forced_broadcasts(
    profile_plan,
):
    assert not re.search(
        "Python|Pandas|NestedLoop|Cartesian|Broadcast|SinglePartition", profile_plan
    )


def test_profile_pushes_down_partner_filter_and_prunes_columns(profile_plan):
    assert "EqualTo(partner_login_id,7001)" in profile_plan
    assert not re.search(
        "sitedetails|pan_number|phone_number|polynomial_equation", profile_plan
    )


def test_vehicle_details_are_shuffled_once(profile_plan):
    lines = profile_plan.splitlines()
    [scan_index] = [
        n
        for n, line in enumerate(lines)
        if "FileScan" in line and "engine_specification" in line
    ]

    def get_depth(line: str) -> int:
        return re.search("[A-Za-z]", line).start()

    ancestors = [lines[scan_index]]
    for line in reversed(lines[:scan_index]):
        if get_depth(line) < get_depth(ancestors[-1]):
            ancestors.append(line)
    assert sum("Exchange" in line for line in ancestors) == 1


def test_latest_threshold_applies_partial_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"from_json.*Exchange.*WindowGroupLimit[^\n]*Partial",
        plan_of(latest_device_threshold),
        re.DOTALL,
    )


@pytest.mark.parametrize(
    "query",
    [
        latest_device_threshold,
        device_thresholds,
        approx_threshold_quantiles,
        settings_key_census,
        calibration_tanks_flatten,
    ],
)
def test_json_is_parsed_once(plan_of, query):
    assert plan_of(query).count("from_json(") == 1


@pytest.mark.parametrize("query", [maker_canonical_names, maker_token_frequencies])
def test_names_are_normalized_once_rather_than_once_per_rule(spark, data_root, query):
    optimized_plan = (
        query(spark, str(data_root / "sf0.01"))._jdf.queryExecution().optimizedPlan()
    )
    assert optimized_plan.toString().count("lower(") == 1

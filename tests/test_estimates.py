"""Tests that approximate queries and samples stay within their error bounds of the exact results."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetloom.plans.audits.columns import WATCHED_KEYS, find_hot_join_keys
from fleetloom.plans.audits.queries import approx_hot_join_keys, stratified_audit_sample
from fleetloom.plans.audits.sampling import stratified_sample
from fleetloom.plans.settings.queries import (
    approx_distinct_devices,
    approx_threshold_quantiles,
)
from fleetloom.plans.sql import PARSED_SETTINGS, scrubbed
from tests.support import collect_sorted_rows, run_sql, write_extracts


@pytest.fixture(params=["realistic", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, tmp_path, large_inputs):
    dataset_dirs = {
        "realistic": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": write_extracts(tmp_path),
    }
    return dataset_dirs[request.param]


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_approx_distinct_devices_within_tolerance(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT uniqueid)
            FROM (SELECT *, unnest([strftime(updated_at, '%Y-%m'), strftime(updated_at, '%Y'), 'all']) AS period
                  FROM {PARSED_SETTINGS} WHERE uniqueid IS NOT NULL AND updated_at IS NOT NULL)
            GROUP BY period ORDER BY period""",
    )
    estimates = collect_sorted_rows(approx_distinct_devices(spark, data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in expected], rel=0.03
    )


def test_approx_threshold_quantiles_within_tolerance(spark, data_dir):
    thresholds_by_month = dict(
        run_exact_query(
            data_dir,
            f"""SELECT date_trunc('month', updated_at)::DATE, list(threshold) FROM {PARSED_SETTINGS}
                WHERE outcome = 'ok' AND updated_at IS NOT NULL GROUP BY 1""",
        )
    )
    estimates = defaultdict(dict)
    for month, percentile, version_count, threshold in collect_sorted_rows(
        approx_threshold_quantiles(spark, data_dir)
    ):
        values, fraction = thresholds_by_month[month], percentile / 100
        assert version_count == len(values) and threshold in values
        assert (
            sum(value < threshold for value in values)
            <= (fraction + 0.005) * version_count + 1
        )
        assert (
            sum(value <= threshold for value in values)
            >= (fraction - 0.005) * version_count - 1
        )
        estimates[month][percentile] = threshold
    assert estimates.keys() == thresholds_by_month.keys()
    for quantiles in estimates.values():
        assert list(quantiles) == [5, 25, 50, 75, 95, 99] and list(
            quantiles.values()
        ) == sorted(quantiles.values())


def test_approx_hot_join_keys_within_tolerance(spark, data_dir):
    hot_keys = collect_sorted_rows(approx_hot_join_keys(spark, data_dir))
    for table, column in WATCHED_KEYS:
        counts = dict(
            run_exact_query(
                data_dir, f"SELECT {column}::VARCHAR, count(*) FROM {table} GROUP BY 1"
            )
        )
        total = sum(counts.values())
        reported = {row[2]: row[3:] for row in hot_keys if row[:2] == (table, column)}
        assert {
            key for key, count in counts.items() if count >= total / 100
        } <= reported.keys()
        for key, (table_rows, estimate) in reported.items():
            assert table_rows == total and counts[key] >= total / 200 >= abs(
                estimate - counts[key]
            )


def test_hot_key_counts_cover_all_rows_of_large_table(spark):
    total, bucket = 4_000_000, F.col("id") % 1000
    key = (
        F.when(bucket < 333, None)
        .when(bucket < 343, -1)
        .when(bucket < 347, -2)
        .otherwise(F.col("id"))
    )
    hot_keys = collect_sorted_rows(
        find_hot_join_keys(
            {"t": spark.range(total).select(key.alias("key"))}, [("t", "key")]
        )
    )
    assert {row[2]: row[4] for row in hot_keys} == {None: 1_332_000, "-1": 40_000}


def test_audit_sample_has_expected_size_per_stratum(spark, data_dir):
    strata = run_exact_query(
        data_dir,
        f"SELECT {scrubbed('vehicle_type')}, status, list(entity_id) FROM entities GROUP BY 1, 2",
    )
    sample = collect_sorted_rows(stratified_audit_sample(spark, data_dir))
    assert sum(row[4] for row in sample) == pytest.approx(
        sum(len(entity_ids) for *_, entity_ids in strata)
    )
    for *stratum, entity_ids in strata:
        sampled = {row[0]: row[3] for row in sample if list(row[1:3]) == stratum}
        assert len(sampled) == math.ceil(len(entity_ids) / 50)
        assert sampled.keys() <= set(entity_ids) and set(sampled.values()) == {
            len(entity_ids)
        }
        if len(sampled) >= 100:
            median_id = statistics.median(entity_ids)
            assert (
                0.3
                <= statistics.mean(entity_id <= median_id for entity_id in sampled)
                <= 0.7
            )


def test_sample_depends_on_seed_but_not_row_order(spark, large_inputs):
    df = spark.range(3000).withColumn("kind", F.when(F.col("id") % 3 > 0, "common"))
    sample = collect_sorted_rows(stratified_sample(df, "id", ["kind"], 50, seed=1))
    assert (
        collect_sorted_rows(
            stratified_sample(
                df.orderBy(F.desc("id")).repartition(5), "id", ["kind"], 50, seed=1
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(stratified_sample(df, "id", ["kind"], 50, seed=2)) != sample
    )

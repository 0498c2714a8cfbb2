"""Tests that joins match a nested-loop reference and distribute hot keys across tasks."""

import random
from collections import Counter

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetloom.operators.joins import enrich, lookup
from fleetloom.operators.skew import find_hot_key_labels, inputs_fit_broadcast
from fleetloom.storage import materialize
from tests.support import (
    FIXED_PARTITIONS,
    LARGE_INPUT_SETTINGS,
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

KEY_PARTS = st.sampled_from([None, 1, 7])
KEY_COUNTS = st.dictionaries(
    st.tuples(KEY_PARTS, KEY_PARTS), st.sampled_from([1, 2, 30]), min_size=3
)


def test_case_insensitive_name_collision_suffixes_right_column(spark):
    left_df = spark.createDataFrame([(1, "mine")], "key int, status string")
    right_df = spark.createDataFrame(
        [(1, "theirs", "north")], "key int, Status string, zone string"
    )
    joined_df = enrich(left_df, right_df, "key", "key", suffix="_client")
    assert joined_df.columns == ["key", "status", "Status_client", "zone"]
    assert collect_sorted_rows(joined_df) == [(1, "mine", "theirs", "north")]


def test_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        enrich(spark.range(1), spark.range(1), "id", "id", "full")


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("null_keys_match", [True, False])
def test_salting_preserves_join_results(spark, large_inputs, how, null_keys_match):
    rng = random.Random(1)
    left_keys = (
        ["hot left"] * 60
        + ["hot alone"] * 40
        + [None] * 30
        + ["hot right"] * 2
        + list("abcdeff")
    )
    right_keys = ["hot right"] * 60 + [None] * 25 + ["hot left"] * 2 + list("aabcxyz")
    left_rows, right_rows = (
        list(enumerate(rng.sample(keys, len(keys)))) for keys in (left_keys, right_keys)
    )
    expected = []
    for left_id, key in left_rows:
        matches = [
            right_id
            for right_id, right_key in right_rows
            if right_key == key and (null_keys_match or key is not None)
        ]
        expected += [
            (left_id, key, right_id) for right_id in matches or [None] * (how == "left")
        ]

    dfs = spark.createDataFrame(left_rows, "a int, key string"), spark.createDataFrame(
        right_rows, "b int, key string"
    )
    assert set(find_hot_key_labels(dfs[0], ["key"])) == {"hot left", "hot alone", None}
    assert set(find_hot_key_labels(dfs[1], ["key"])) == {"hot right", None}
    assert (
        collect_sorted_rows(
            enrich(*dfs, "key", "key", how, null_keys_match=null_keys_match)
        )
        == expected
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
@pytest.mark.parametrize(
    ("ids", "partitions"),
    [([], 32), (["id"], 1)],
    ids=["identical rows", "one input file"],
)
def test_hot_key_rows_are_distributed_across_tasks(
    spark, large_inputs, hot_side, ids, partitions
):
    uniform_df = spark.range(0, 60_000, 1, partitions).select(
        F.col("id").alias("key"), *ids
    )
    uniform_df = materialize(uniform_df) if partitions == 1 else uniform_df
    skewed_df = uniform_df.withColumn(
        "key", F.when(F.col("key") % 2 == 0, 0).otherwise(F.col("key"))
    )
    left_df, right_df = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )
    with session_settings(spark, FIXED_PARTITIONS):
        assert get_max_partition_fraction(left_df.join(right_df, "key", "left")) > 0.33
        assert (
            get_max_partition_fraction(enrich(left_df, right_df, "key", "key")) < 0.15
        )


def test_lookup_handles_composite_keys_and_mismatched_key_types(spark, large_inputs):
    left_df = spark.createDataFrame(
        [("a", 1)] * 50 + [("a", 2), (None, 1)], "name string, number long"
    )
    expected = [(None, 1, None), *[("a", 1, "found")] * 50, ("a", 2, None)]
    for key_type in ("long", "int"):
        schema = f"name string, number {key_type}, note string"
        right_df = spark.createDataFrame([("a", 1, "found"), (None, 1, "null")], schema)
        assert (
            collect_sorted_rows(lookup(left_df, right_df, ["name", "number"]))
            == expected
        )


@settings(max_examples=8, deadline=None, derandomize=True)
@example({(None, 7): 1, (7, None): 1, (1, 1): 1}, {(7, None): 100}, "left", True)
@example({(None, 7): 30, (7, None): 30}, {(7, None): 30}, "left", True)
@given(KEY_COUNTS, KEY_COUNTS, st.sampled_from(["left", "inner"]), st.booleans())
def test_salting_nullable_composite_keys_preserves_join_results(
    spark, left_counts, right_counts, how, null_keys_match
):
    left_rows = [(*key, n) for n, key in enumerate(Counter(left_counts).elements())]
    right_rows = [(*key, n) for n, key in enumerate(Counter(right_counts).elements())]
    expected = []
    for row in left_rows:
        matches = [
            other[2]
            for other in right_rows
            if other[:2] == row[:2] and (null_keys_match or None not in row)
        ]
        expected += [
            (*row, right_id) for right_id in matches or [None] * (how == "left")
        ]
    dfs = spark.createDataFrame(
        left_rows, "x int, y int, a int"
    ), spark.createDataFrame(right_rows, "x int, y int, b int")
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        joined_df = enrich(
            *dfs, ["x", "y"], ["x", "y"], how, null_keys_match=null_keys_match
        )
        assert Counter(collect_sorted_rows(joined_df)) == Counter(expected)


def test_hot_key_is_distributed_when_key_types_differ(spark, large_inputs):
    skewed_df = spark.range(60_000).select(
        "id", (F.col("id") * (F.col("id") % 2)).cast("int").alias("key")
    )
    with session_settings(spark, FIXED_PARTITIONS):
        assert (
            get_max_partition_fraction(
                lookup(skewed_df, spark.range(60_000).toDF("key"), "key")
            )
            < 0.15
        )


def test_broadcast_check_uses_stored_input_size(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id long"
    )
    stored_df = materialize(unknown_size_df)
    assert inputs_fit_broadcast(stored_df.join(stored_df, "id"))
    assert not inputs_fit_broadcast(stored_df.join(unknown_size_df, "id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert not inputs_fit_broadcast(stored_df)


def test_large_table_is_prefiltered_by_semi_join_before_shuffle(spark):
    small_df = materialize(spark.range(0, 3, 1, 1))
    large_df = materialize(spark.range(2, 100_000).withColumn("twice", F.col("id") * 2))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20kb"}):
        joined_df = lookup(small_df, large_df, "id")
        assert "LeftSemi, BuildRight" in get_physical_plan(joined_df)
        assert collect_sorted_rows(joined_df) == [(0, None), (1, None), (2, 4)]


def test_join_is_salted_when_side_is_small_on_disk_but_not_broadcast(spark):
    skewed_df = spark.range(60_000).select(
        "id", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 999).alias("key")
    )
    keys_df = materialize(spark.range(0, 1000, 1, 1).toDF("key"))
    self_joined_df = keys_df.join(keys_df, "key")
    with session_settings(
        spark, FIXED_PARTITIONS | {"spark.sql.autoBroadcastJoinThreshold": "20kb"}
    ):
        assert inputs_fit_broadcast(self_joined_df)
        assert (
            get_max_partition_fraction(lookup(skewed_df, self_joined_df, "key")) < 0.15
        )

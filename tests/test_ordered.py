"""Test ordered scans and the operators built on them against plain Python reference implementations."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetloom.operators import ordered
from fleetloom.operators.ordered import OrderedGroups
from fleetloom.operators.quantiles import (
    cumulative_distribution,
    median_of,
    percentile_of,
)
from fleetloom.operators.ranking import latest_per_key
from fleetloom.operators.temporal import events_within, last_event_before
from tests.support import collect_sorted_rows, utc

pytestmark = pytest.mark.usefixtures("large_inputs")

KEYS = ["hot"] * 6 + [None] * 4 + list("abcdefghij")


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
@pytest.mark.parametrize("sliced", [True, False])
def test_scan(spark, keys, sliced):
    rng = random.Random(2)
    # Use sparse values so the nearest non-null value is often several slices away.
    values = [None] * 30 + [-3, 5, 8]
    positions = [None, *(2**60 + n for n in range(50)), *range(-200, 350)]
    rows = [
        (n, rng.choice(KEYS), position, rng.choice(values))
        for n, position in enumerate(positions)
    ]
    df = spark.createDataFrame(rows, "n int, key string, at long, value int")
    groups = (
        OrderedGroups.of(df, keys, ["at"])
        if sliced
        else OrderedGroups(tuple(keys), ("at",))
    )
    assert (len(groups.cuts) > 8) == sliced

    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[1] == row[1]]
        group.sort(key=lambda other: -math.inf if other[2] is None else other[2])
        index = group.index(row)
        before, after = (
            [r[3] for r in window if r[3] is not None]
            for window in (group[:index], group[index + 1 :])
        )
        nearest = before[-1] if before else None, after[0] if after else None
        expected.append(
            (
                *row,
                sum(before),
                sum(after),
                max(before, default=None),
                min(after, default=None),
                *nearest,
            )
        )

    measures = (
        ordered.sum_before,
        ordered.sum_after,
        ordered.max_before,
        ordered.min_after,
    )
    measures += ordered.previous, ordered.following
    assert (
        collect_sorted_rows(
            groups.scan(
                df, **{measure.__name__: measure("value") for measure in measures}
            )
        )
        == expected
    )


def test_slices_are_balanced_by_row_count_on_skewed_data(spark):
    skewed_position = F.when(F.col("id") < 9_990, F.col("id")).otherwise(
        F.col("id") * 10**9
    )
    df = spark.range(10_000).select(
        F.lit("hot").alias("key"), skewed_position.alias("at")
    )
    groups = OrderedGroups.of(df, ["key"], ["at"])
    boundaries = [0, *groups.cuts, 10_000]
    assert max(high - low for low, high in zip(boundaries, boundaries[1:])) < 1_000


def test_exact_quantiles(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(KEYS), float(rng.choice([7, rng.randrange(1000)])))
        for _ in range(900)
    ]
    distribution_df = cumulative_distribution(
        spark.createDataFrame([*rows, ("a", None)], "key string, value double"),
        ["key"],
        "value",
    )
    actual = (
        distribution_df.groupBy("key")
        .agg(median_of("value"), percentile_of("value", 90), F.max("group_size"))
        .collect()
    )
    assert len(actual) == len(set(KEYS))
    for key, *stats in actual:
        values = sorted(value for row_key, value in rows if row_key == key)
        assert stats == [
            statistics.median(values),
            values[math.ceil(len(values) * 9 / 10) - 1],
            len(values),
        ]


def test_temporal_joins(spark):
    rng = random.Random(4)
    window_duration = timedelta(minutes=5)
    timestamps = [
        None,
        *(utc("2023-11-05 03:00") + timedelta(minutes=n) for n in range(200)),
    ]
    left_rows = [
        (n, rng.choice([*KEYS, "silent"]), rng.choice(timestamps)) for n in range(300)
    ]
    events = [
        (rng.choice(KEYS), rng.choice(timestamps), rng.randint(1, 3))
        for _ in range(300)
    ]
    left_df = spark.createDataFrame(left_rows, "n int, key string, at timestamp")
    events_df = spark.createDataFrame(events, "key string, at timestamp, events long")

    expected_latest, expected_within = [], []
    for row in left_rows:
        _, key, left_ts = row
        key_events = [
            (ts, count)
            for event_key, ts, count in events
            if event_key == key and None not in (key, left_ts, ts)
        ]
        matches = [
            (ts, count)
            for ts, count in key_events
            if left_ts <= ts <= left_ts + window_duration
        ]
        expected_latest.append(
            (*row, max((ts for ts, _ in key_events if ts <= left_ts), default=None))
        )
        expected_within.append(
            (
                *row,
                sum(count for _, count in matches),
                min((ts for ts, _ in matches), default=None),
            )
        )
    assert (
        collect_sorted_rows(last_event_before(left_df, events_df, ["key"], "at"))
        == expected_latest
    )
    assert (
        collect_sorted_rows(
            events_within(left_df, events_df, ["key"], "at", window_duration)
        )
        == expected_within
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_per_key_is_independent_of_partitioning(spark, partitions):
    df = spark.createDataFrame(
        [(key, n % 50) for n, key in enumerate(KEYS * 10)], "key string, version int"
    )
    latest_df = latest_per_key(df.repartition(partitions), ["key"], [F.desc("version")])
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        df.groupBy("key").max("version")
    )

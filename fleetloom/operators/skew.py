"""Detect hot keys that would overload a single task, so that joins and scans can split them.

Skew detection only affects partitioning. Results are the same regardless of which keys are classified as hot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from fleetloom.functions.codes import flag_membership

# Single-column keys of these types are used directly as labels; all other keys are hashed.
PLAIN_TYPES = (IntegralType, StringType)

# Approximate sample size for estimating key frequencies. Keeps the standard error below 0.05 percentage points.
SKEW_SAMPLE_ROWS = 1_000_000


def num_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets per hot key. A key is hot if it exceeds one bucket's share of its table."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def inputs_fit_broadcast(rows: DataFrame) -> bool:
    """Return whether the combined inputs of ``rows`` fit within the session's broadcast threshold.

    Sizes come from file listings, so no Spark job is triggered. Inputs of unknown size count as too large.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return _within_broadcast_limit(
        rows.sparkSession, [leaves.apply(i) for i in range(leaves.size())]
    )


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` fits within the broadcast threshold.

    Spark greatly overestimates the size of join results.
    """
    return _within_broadcast_limit(
        rows.sparkSession, [rows._jdf.queryExecution().optimizedPlan()]
    )


def _within_broadcast_limit(spark: SparkSession, plans: list) -> bool:
    return (
        sum(int(plan.stats().sizeInBytes()) for plan in plans)
        <= spark._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_key_labels(rows: DataFrame, keys: Sequence[str]) -> list:
    """Return a label for each hot key. The result size scales with the cluster, not with the data volume."""
    return _measure(rows, [keys])[0]


def find_hot_key_labels_by_column(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, list]:
    """Return :func:`find_hot_key_labels` for several single-column keys, sampling the table only once."""
    return dict(
        zip(columns, _measure(rows, [[column] for column in columns]), strict=True)
    )


def _measure(rows: DataFrame, keys: Sequence[Sequence[str]]) -> list[list]:
    if inputs_fit_broadcast(rows):
        return [[] for _ in keys]
    num_buckets = num_salt_buckets(rows.sparkSession)
    row_count = rows.count()
    fraction = min(1.0, SKEW_SAMPLE_ROWS / max(row_count, 1))
    label_cols = [f"label_{i}" for i in range(len(keys))]
    hot_keys = (
        rows.select(
            *[
                _label(rows, key).alias(name)
                for key, name in zip(keys, label_cols, strict=True)
            ]
        )
        .sample(fraction, seed=0)
        .groupingSets([[name] for name in label_cols], *label_cols)
        .agg(
            F.count("*").alias("rows"),
            *[F.grouping(name).alias(f"skips_{name}") for name in label_cols],
        )
        .filter(F.col("rows") > fraction * max(row_count / num_buckets, num_buckets))
        .collect()
    )
    return [
        [row[name] for row in hot_keys if not row[f"skips_{name}"]]
        for name in label_cols
    ]


def is_hot_key(rows: DataFrame, keys: Sequence[str], labels: Sequence) -> Column:
    """Flag rows whose key label is in ``labels``.

    The labels must come from :func:`find_hot_key_labels` on a table with the same key types.
    """
    return flag_membership(_label(rows, keys), labels)


def _label(rows: DataFrame, keys: Sequence[str]) -> Column:
    if len(keys) == 1 and isinstance(rows.schema[keys[0]].dataType, PLAIN_TYPES):
        return F.col(keys[0])
    return F.xxhash64(*keys)

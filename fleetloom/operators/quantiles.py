"""Exact quantiles for groups of any size.

Spark's built-in exact percentile holds every value of a group in one task's memory. These functions use the
cumulative distribution instead, which is computed with an ordered scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.ordered import OrderedGroups, sum_after, sum_before


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``occurrences``, the cumulative count ``at_most`` and ``group_size`` per key and non-null value."""
    df = df.filter(F.isnotnull(value_col))
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))
    cumulative_count = F.col("_below") + F.col("occurrences")
    return (
        OrderedGroups.of(df, keys, [value_col])
        .scan(counts, _below=sum_before("occurrences"), _above=sum_after("occurrences"))
        .withColumns(
            {
                "at_most": cumulative_count,
                "group_size": cumulative_count + F.col("_above"),
            }
        )
        .drop("_below", "_above")
    )


def percentile_of(value_col: str, percent: int) -> Column:
    """Aggregate a :func:`cumulative_distribution` to its nearest-rank percentile, with ``percent`` from 0 to 100."""
    return _min_where(
        value_col, F.col("at_most") * 100 >= F.col("group_size") * percent
    )


def median_of(value_col: str) -> Column:
    """Aggregate a :func:`cumulative_distribution` to its median, averaging the middle two values for even counts."""
    upper_median = _min_where(value_col, F.col("at_most") * 2 > F.col("group_size"))
    return percentile_of(value_col, 50) / 2 + upper_median / 2


def _min_where(value_col: str, condition: Column) -> Column:
    return F.min(F.when(condition, F.col(value_col)))

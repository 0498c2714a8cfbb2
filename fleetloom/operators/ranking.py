"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def sortable_keys(df: DataFrame, keys: Sequence[str]) -> list[Column | str]:
    """Return ``keys`` for a window or sort-based aggregate, prepending their hash if the first key is a string.

    Spark sorts fastest when the first eight bytes differ, which is not the case for ids with a common prefix.
    """
    first_key_is_string = bool(keys) and isinstance(
        df.schema[keys[0]].dataType, StringType
    )
    return [F.xxhash64(*keys), *keys] if first_key_is_string else list(keys)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their row number in ``rank_no``. Null keys form one group.

    Spark applies the limit within each task before the shuffle, so even a heavily skewed key
    shuffles at most ``limit`` rows per task.
    """
    rank = F.row_number().over(
        Window.partitionBy(*sortable_keys(df, keys)).orderBy(*order_by)
    )
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(df, keys, order_by, 1).drop("rank_no")

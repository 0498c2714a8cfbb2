"""Data skipping: read only the parts of a large table that overlap a batch's key ranges.

Parquet stores min/max statistics for every row group and page. If a table is clustered by a key,
a filter made of a few ranges of that key lets the reader skip the rest.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from fleetloom.functions.logic import any_of
from fleetloom.operators.skew import inputs_fit_broadcast

MAX_RANGES = 32

_MICROSECOND = timedelta(microseconds=1)


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort ``df`` by ``key`` in preparation for writing."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


@dataclass(frozen=True)
class KeyRanges:
    """A few ranges covering every ``key`` value in a batch. Timestamp ranges are padded by ``before`` and ``after``."""

    batch: DataFrame
    key: str
    before: timedelta = timedelta(0)
    after: timedelta = timedelta(0)

    def narrow(
        self, df: DataFrame, start_col: str | None = None, end_col: str | None = None
    ) -> DataFrame:
        """Filter ``df`` to rows whose interval from ``start_col`` to ``end_col`` overlaps one of the key ranges.

        The filter is coarse, so rows that match no batch key may remain. ``start_col`` defaults to the batch key
        and ``end_col`` to ``start_col``. Null keys are always kept, and small tables are not worth filtering.
        """
        if inputs_fit_broadcast(df):
            return df
        start = F.col(start_col or self.key)
        end = F.col(end_col or start_col or self.key)
        return df.filter(
            any_of(
                [
                    start.isNull(),
                    *[(end >= low) & (start <= high) for low, high in self._bounds],
                ]
            )
        )

    @cached_property
    def _bounds(self) -> list[tuple[Column, Column]]:
        is_timestamp = isinstance(self.batch.schema[self.key].dataType, TimestampType)
        keys = self.batch.select(
            (F.unix_micros(self.key) if is_timestamp else F.col(self.key)).alias("key")
        ).dropna()
        partitioned = keys.repartitionByRange(MAX_RANGES, "key").withColumn(
            "part", F.spark_partition_id()
        )
        bounds = (
            partitioned.groupBy("part")
            .agg(F.min("key"), F.max("key"))
            .drop("part")
            .collect()
        )
        if not is_timestamp:
            return [(F.lit(low), F.lit(high)) for low, high in bounds]
        padded = (
            (low - self.before // _MICROSECOND, high + self.after // _MICROSECOND)
            for low, high in bounds
        )
        return [
            (F.timestamp_micros(F.lit(low)), F.timestamp_micros(F.lit(high)))
            for low, high in padded
        ]

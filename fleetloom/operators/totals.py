"""Table-level aggregates for load reporting and checkpointing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from fleetloom.functions.times import coerce_timestamp, epoch_to_timestamp
from fleetloom.operators.columns import union_all


def high_water_mark(df: DataFrame, column: str) -> DataFrame:
    """Return one row with ``last_sync_ts``, the latest valid time in an epoch, timestamp or string column."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, NumericType):
        timestamp = epoch_to_timestamp(column)
    elif isinstance(data_type, TimestampType):
        timestamp = F.col(column)
    else:
        timestamp = coerce_timestamp(F.col(column).cast("string"))
    return df.agg(F.max(timestamp).alias("last_sync_ts"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    tagged_df = union_all(
        df.select(F.lit(i).alias("table_no")) for i, df in enumerate(tables.values())
    )
    counts = tagged_df.agg(
        *[
            F.count_if(F.col("table_no") == i).alias(name)
            for i, name in enumerate(tables)
        ]
    )
    return counts.unpivot([], None, "table_name", "row_count")

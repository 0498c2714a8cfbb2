"""Profile the values in source columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)

from fleetloom.functions.codes import flag_membership
from fleetloom.functions.logic import quoted
from fleetloom.functions.nulls import is_null_like
from fleetloom.operators.columns import union_all
from fleetloom.sources.catalog import Tables

# Join keys that are known to be prone to default and placeholder values.
WATCHED_KEYS = (
    ("vehicle_algo_details", "uniqueid"),
    ("entities", "client_login_id"),
    ("entities", "device_unique_id_fk"),
    ("fuel_calibration_detail", "vehicle_id"),
)


def profile_columns(tables: Tables) -> DataFrame:
    """Compute row, null, null-like and exact distinct counts and the maximum string length for each column.

    Each table is scanned once. Values are counted per column, with partial aggregation before the only
    large shuffle, and all statistics are derived from those counts.
    """
    columns = [(table, field) for table, df in tables.items() for field in df.schema]
    unpivoted_dfs, offset = [], 0
    for df in tables.values():
        exploded_df = df.select(
            F.posexplode(F.array(*map(_as_text, df.schema))).alias("position", "value")
        )
        unpivoted_dfs.append(
            exploded_df.select((F.col("position") + offset).alias("column_no"), "value")
        )
        offset += len(df.columns)
    # NaN is the only non-string value that is null-like once cast to a string.
    null_like = is_null_like("value")
    occurrences = F.col("count")
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(F.when(F.isnull("value"), occurrences)).alias("null_count"),
            F.sum(F.when(null_like, occurrences)).alias("null_like_count"),
            F.count_if(~null_like).alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    metadata = {
        "table_name": [table for table, _ in columns],
        "column_name": [field.name for _, field in columns],
        "is_text": [isinstance(field.dataType, StringType) for _, field in columns],
    }
    col_idx = F.col("id").cast("int")
    metadata_df = stats_df.sparkSession.range(len(columns), numPartitions=1).select(
        col_idx.alias("column_no"),
        *[
            F.get(F.lit(values), col_idx).alias(name)
            for name, values in metadata.items()
        ]
    )
    return (
        metadata_df.join(stats_df, "column_no", "left")
        .fillna(0, ["row_count", "null_count", "null_like_count", "distinct_count"])
        .withColumn("max_length", F.when(F.col("is_text"), F.col("max_length")))
        .drop("column_no", "is_text")
    )


def _as_text(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are equal."""
    value = F.col(quoted(field.name))
    if isinstance(field.dataType, (FloatType, DoubleType)):
        value = value + 0.0
    elif isinstance(field.dataType, TimestampType):
        value = F.unix_micros(value)
    return value.cast("string")


def find_hot_join_keys(
    tables: Tables,
    keys: Sequence[tuple[str, str]] = WATCHED_KEYS,
    min_share: float = 0.01,
) -> DataFrame:
    """Return the join key values, including null, that account for at least ``min_share`` of a table's rows."""
    return union_all(
        _frequent_values(
            tables[table].select(F.col(column).alias("value")), min_share
        ).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col("value").cast("string").alias("key_value"),
            "table_rows",
            "estimated_rows",
        )
        for table, column in keys
    )


def _frequent_values(df: DataFrame, min_share: float) -> DataFrame:
    """Find up to ``2 / min_share`` frequent-value candidates with a fixed-size sketch, then count only those."""
    [candidates] = df.dropna().freqItems(["value"], min_share / 2).first()
    row_count = df.count()
    return (
        df.filter(flag_membership("value", [*candidates, None]))
        .groupBy("value")
        .agg(
            F.lit(row_count).cast("long").alias("table_rows"),
            F.count("*").alias("estimated_rows"),
        )
        .filter(F.col("estimated_rows") / F.col("table_rows") >= min_share)
    )

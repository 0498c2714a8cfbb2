"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fleetloom.sources.schemas import SCHEMAS

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}
FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def epoch(text: str) -> int:
    return int(utc(text).timestamp())


def build_source_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named source's schema. Omitted columns are null."""
    assert {column for row in rows for column in row} <= set(SCHEMAS[name].names)
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def build_source_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(build_source_table(name, rows), SCHEMAS[name])


def write_extracts(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a Parquet extract for each source table and return the directory. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_source_table(name, tables.get(name, ())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in sorted order, nulls first, with timestamps in UTC regardless of the system time zone."""
    return _sorted_rows(df.toArrow())


def evaluate(
    spark: SparkSession,
    expression: Column,
    inputs: Sequence,
    input_type: str = "string",
) -> list:
    """Evaluate the expression for each input, supplied in the ``value`` column."""
    df = spark.createDataFrame(
        list(enumerate(inputs)), f"position int, value {input_type}"
    )
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("position", expression.alias("result"))
        )
    ]


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, order, types and rows (including duplicates) match the SQL result."""
    actual = _normalize_types(result_df.toArrow())
    expected = _normalize_types(run_sql(data_dir, sql))
    assert actual.schema == expected.schema, f"{actual.schema} != {expected.schema}"
    assert_rows(_sorted_rows(actual), _sorted_rows(expected))


def assert_rows(actual_rows: Sequence[tuple], expected_rows: Sequence[tuple]) -> None:
    """Assert that the rows match in order, within floating-point tolerance."""
    for actual, expected in zip(actual_rows, expected_rows):
        assert len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        ), f"{actual} != {expected}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def inject_task_failure(df: DataFrame, column: str, value) -> DataFrame:
    """Return a DataFrame that fails any task that encounters ``value`` in ``column``."""
    return df.withColumn(
        column,
        F.when(F.col(column) == value, F.raise_error("task lost")).otherwise(
            F.col(column)
        ),
    )


def get_parquet_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of each Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return actual == wanted

"""Define source tables and read them with their declared schemas."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType, TimestampType

from fleetloom.concurrency import run_concurrently
from fleetloom.errors import SourceError
from fleetloom.functions.times import coerce_timestamp
from fleetloom.operators.cleaning import exact_int64
from fleetloom.operators.columns import (
    rename_columns,
    select_contract,
    resolve_column_names,
)
from fleetloom.sinks.published import PublishedTable
from fleetloom.sources.database import Database
from fleetloom.sources.parquet import ParquetFolder
from fleetloom.sources.schemas import SCHEMAS
from fleetloom.storage import materialize

Source = ParquetFolder | Database


@dataclass(frozen=True)
class SourceTable:
    """Read configuration for a source table.

    Attributes:
        schema: The columns to read, with their types. Source names may differ in case and underscores,
            so ``entity_id`` matches ``entityId``.
        row_filter: Spark SQL predicate on the declared columns, pushed down to the source where possible.
        split_by: Partition column for parallel database reads; it need not be in ``schema``.
        stored_names: Source names for declared columns that differ by more than case and underscores.
    """

    source: Source
    name: str
    schema: StructType
    row_filter: str | None = None
    split_by: str | None = None
    stored_names: Mapping[str, str] = field(default_factory=dict)


Catalog = Mapping[str, SourceTable]
Tables = Mapping[str, DataFrame]


def read_table(spark: SparkSession, table: SourceTable) -> DataFrame:
    """Read a table's declared columns, cast to their declared types. A missing table or column raises an error."""
    with _wrap_source_errors(f"Cannot read table {table.name}"):
        source_df = table.source.table(spark, table.name)
        source_columns = resolve_column_names(
            table.schema.names, source_df.columns, table.name, table.stored_names
        )
        if table.source.is_live and table.split_by:
            [split_by] = resolve_column_names(
                [table.split_by], source_df.columns, table.name, table.stored_names
            )
            source_df = table.source.table(spark, table.name, split_by)
    df = rename_columns(
        select_contract(source_df, source_columns),
        dict(zip(source_columns, table.schema.names, strict=True)),
    )
    field_pairs = zip(df.schema, table.schema, strict=True)
    if casts := {
        expected.name: _cast_to_declared_type(actual, expected)
        for actual, expected in field_pairs
        if actual.dataType != expected.dataType
    }:
        df = df.withColumns(casts)
    return df.filter(table.row_filter) if table.row_filter else df


def read_query(
    spark: SparkSession, source: Source, sql: str, split_by: str | None = None
) -> DataFrame:
    """Run a SELECT against a source and return the typed result. An unknown table or column raises :class:`SourceError`.

    Set ``split_by`` to a result column to fetch a large result from a database in parallel.
    """
    with _wrap_source_errors("Cannot run the query"):
        return source.query(spark, sql.rstrip().rstrip(";"), split_by)


def load_sources(spark: SparkSession, catalog: Catalog) -> dict[str, DataFrame]:
    """Load every catalog table. Live database tables are materialized once, so downstream steps see the same rows."""

    def load_table(name: str) -> DataFrame:
        df = read_table(spark, catalog[name])
        return materialize(df, name) if catalog[name].source.is_live else df

    return run_concurrently(spark, catalog, load_table)


def stage_sources(
    spark: SparkSession, catalog: Catalog, staging_dir: str
) -> dict[str, DataFrame]:
    """Copy each catalog table once to ``<staging_dir>/<name>``, replacing any previous copy."""
    source_dfs = run_concurrently(
        spark, catalog, lambda name: read_table(spark, catalog[name])
    )

    def stage_table(name: str) -> DataFrame:
        staging_table = PublishedTable(spark, f"{staging_dir}/{name}")
        staging_table.replace(source_dfs[name])
        return staging_table.read()

    return run_concurrently(spark, catalog, stage_table)


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all declared columns of a table from a directory of extracts."""
    return read_table(spark, SourceTable(ParquetFolder(data_dir), name, SCHEMAS[name]))


def read_extracts(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return run_concurrently(
        spark, names, lambda name: read_extract(spark, data_dir, name)
    )


def _cast_to_declared_type(
    source_field: StructField, declared_field: StructField
) -> Column:
    if isinstance(declared_field.dataType, IntegralType):
        return exact_int64(declared_field.name, source_field.dataType).cast(
            declared_field.dataType
        )
    if isinstance(declared_field.dataType, TimestampType):
        return coerce_timestamp(F.col(declared_field.name).cast("string"))
    return F.col(declared_field.name).cast(declared_field.dataType)


@contextmanager
def _wrap_source_errors(message_prefix: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        raise SourceError(
            f"{message_prefix}: {str(error).strip().splitlines()[0]}"
        ) from error
    except Py4JJavaError as error:
        raise SourceError(
            f"{message_prefix}: {error.java_exception.getMessage()}"
        ) from error

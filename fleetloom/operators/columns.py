"""Rename, drop and reorder columns, add audit columns, and union DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame

from fleetloom.errors import MissingColumnError
from fleetloom.functions.logic import quoted
from fleetloom.functions.nulls import count_nulls
from fleetloom.functions.times import timestamp_literal

AUDIT_COLUMNS = ("created_at", "updated_at")


def rename_columns(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns in a single step, so two columns can swap names. Missing columns are ignored."""
    new_names = [names.get(name, name) for name in rows.columns]
    return rows if new_names == rows.columns else rows.toDF(*new_names)


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns, raising if any is missing, since a typo would otherwise silently keep the column."""
    require_columns(rows, names)
    return rows.drop(*names)


def select_contract(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select exactly the columns of the data contract, in the given order."""
    require_columns(rows, names)
    return rows if list(names) == rows.columns else rows.select(*map(quoted, names))


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    present = set(rows.columns)
    if missing := [name for name in names if name not in present]:
        raise MissingColumnError(f"Missing columns: {', '.join(missing)}")


def resolve_column_names(
    requested_columns: Iterable[str],
    source_columns: Sequence[str],
    table: str,
    name_overrides: Mapping[str, str],
) -> list[str]:
    """Resolve each requested column to its name in the source table.

    Matching ignores case and underscores, so ``entity_id`` matches ``entityId``. ``name_overrides`` maps
    requested names to source names that differ in other ways.
    """

    def normalize(name: str) -> str:
        return name.replace("_", "").lower()

    source_by_normalized = {normalize(name): name for name in source_columns}
    names = [name_overrides.get(name, name) for name in requested_columns]
    if missing := [
        name for name in names if normalize(name) not in source_by_normalized
    ]:
        raise MissingColumnError(
            f"Table {table} lacks the columns: {', '.join(missing)}"
        )
    return [
        name if name in source_columns else source_by_normalized[normalize(name)]
        for name in names
    ]


def add_audit_columns(rows: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set both audit columns to the run time, fixed on the driver so that task retries write the same value."""
    return rows.withColumns(
        dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(now or datetime.now(UTC)))
    )


def with_null_count(rows: DataFrame) -> DataFrame:
    """Add ``null_count``, the number of nulls in each row, as a completeness metric."""
    return rows.withColumn("null_count", count_nulls(rows.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)

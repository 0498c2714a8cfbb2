"""Cleaning steps that add row-level audit columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.logic import matching_condition_names
from fleetloom.functions.nulls import count_nulls, nullify_null_tokens
from fleetloom.functions.numbers import is_invalid_int64, whole_number
from fleetloom.functions.times import MAX_EPOCH, parse_date_string
from fleetloom.operators.cleaning import (
    cast_int64_strict,
    epochs_to_timestamps,
    normalize_nulls,
    null_normalizable_columns,
    timestamps_to_local_time,
)
from fleetloom.sinks.loads import Target


def scrub_with_audit(df: DataFrame) -> DataFrame:
    """Normalize nulls, adding the changed column names (``scrubbed_columns``) and the resulting ``null_count``."""
    columns = sorted(null_normalizable_columns(df))
    scrubbed = normalize_nulls(
        df.withColumn("_had_value", F.array(*map(F.isnotnull, columns)))
    )
    changed_columns = matching_condition_names(
        {
            name: F.col("_had_value")[i] & F.isnull(name)
            for i, name in enumerate(columns)
        }
    )
    audit_columns = {
        "scrubbed_columns": changed_columns,
        "null_count": count_nulls(df.columns),
    }
    return scrubbed.withColumns(audit_columns).drop("_had_value")


def localize_epochs(df: DataFrame, columns: Sequence[str], timezone: str) -> DataFrame:
    """Convert epoch columns to local time. Invalid epochs become null and are counted in ``out_of_range``."""
    out_of_range_count = sum(
        F.when(~F.col(name).between(0, MAX_EPOCH), 1).otherwise(0) for name in columns
    )
    return timestamps_to_local_time(
        epochs_to_timestamps(
            df.withColumn("out_of_range", out_of_range_count), columns
        ),
        columns,
        timezone,
    )


def parse_dates(df: DataFrame, column: str, into: str) -> DataFrame:
    """Parse a column of manually entered dates, adding the ``outcome``: "parsed", "missing" or "invalid"."""
    outcome = (
        F.when(F.isnotnull(into), "parsed")
        .when(F.isnull(nullify_null_tokens(column)), "missing")
        .otherwise("invalid")
    )
    return df.withColumn(into, parse_date_string(column)).withColumn("outcome", outcome)


def validate_and_load_integers(
    df: DataFrame,
    columns: Sequence[str],
    accepted: Target,
    quarantine: Target,
    strict: bool = False,
) -> None:
    """Write rows whose ``columns`` all pass integer validation to ``accepted``, casting those columns to int64.

    Invalid rows are written to ``quarantine`` unchanged, with their ``bad_columns``. With ``strict``, any
    invalid row fails the job instead, before either table is changed.
    """
    invalid_columns = matching_condition_names(
        {name: is_invalid_int64(name) for name in columns}
    )
    accepted.replace(
        cast_int64_strict(df if strict else df.filter(invalid_columns == ""), columns)
    )
    quarantine.replace(
        df.filter(invalid_columns != "").withColumn("bad_columns", invalid_columns)
    )


def combine_integer_validation_results(
    accepted: DataFrame, quarantined: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both outputs of :func:`validate_and_load_integers`, replacing invalid values with null."""
    coerced = quarantined.withColumns({name: whole_number(name) for name in columns})
    return accepted.unionByName(coerced, allowMissingColumns=True).withColumn(
        "accepted", F.isnull("bad_columns")
    )

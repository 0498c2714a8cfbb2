"""DataFrame-level cleaning: null handling, integer casts, timestamp conversion and name normalization."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from fleetloom.functions.logic import quoted
from fleetloom.functions.names import (
    AliasRule,
    drop_noise_words,
    match_aliases,
    normalize_text,
)
from fleetloom.functions.nulls import NULL_TOKENS, nullify_nan, nullify_null_tokens
from fleetloom.functions.numbers import is_invalid_int64
from fleetloom.functions.times import epoch_to_timestamp, to_local_time

_FLOAT_TYPES = (FloatType, DoubleType)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return normalize_nulls(df, only=_column_names_of_type(df.schema, _FLOAT_TYPES))


def null_tokens_to_null(
    df: DataFrame, tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Replace null placeholder strings with null in every string column."""
    return normalize_nulls(
        df, tokens, only=_column_names_of_type(df.schema, StringType)
    )


def normalize_nulls(
    df: DataFrame,
    tokens: Sequence[str] = NULL_TOKENS,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Replace NaN and null placeholder strings with null, in all columns or those listed in ``only``."""
    fields = [field for field in df.schema if only is None or field.name in only]
    float_exprs = {
        name: nullify_nan(quoted(name))
        for name in _column_names_of_type(fields, _FLOAT_TYPES)
    }
    string_exprs = {
        name: nullify_null_tokens(quoted(name), tokens)
        for name in _column_names_of_type(fields, StringType)
    }
    return df.withColumns(float_exprs | string_exprs)


def null_normalizable_columns(df: DataFrame) -> list[str]:
    """Return the names of the string and floating-point columns, which can hold null placeholders or NaN."""
    return _column_names_of_type(df.schema, (StringType, *_FLOAT_TYPES))


def fill_default(
    df: DataFrame, defaults: Mapping[str, float | int | str | bool]
) -> DataFrame:
    """Replace null and NaN with each column's default."""
    return df.fillna(dict(defaults))


def cast_int64_strict(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to nullable 64-bit integers. NaN becomes null; a lossy cast fails the job."""
    schema = df.schema
    return df.withColumns(
        {name: exact_int64(name, schema[name].dataType) for name in columns}
    )


def exact_int64(name: str, source_type: DataType) -> Column:
    """Build the :func:`cast_int64_strict` expression for a single column."""
    value = F.col(quoted(name))
    if isinstance(source_type, IntegralType):
        return value.cast("long")
    number = (
        value
        if isinstance(source_type, _FLOAT_TYPES)
        else value.try_cast("decimal(38, 18)")
    )
    error_msg = F.concat(
        F.lit(f"{name} is not a whole 64-bit number: "), value.cast("string")
    )
    return F.when(
        is_lossy_int64_cast(name, source_type), F.raise_error(error_msg)
    ).otherwise(number.try_cast("long"))


def is_lossy_int64_cast(name: str, source_type: DataType) -> Column:
    """Return a predicate that is true for values that :func:`cast_int64_strict` would reject."""
    value = F.col(quoted(name))
    if isinstance(source_type, _FLOAT_TYPES):
        return is_invalid_int64(value)
    as_decimal = value.try_cast("decimal(38, 18)")
    as_long = as_decimal.try_cast("long")
    return value.isNotNull() & (as_long.isNull() | (as_decimal != as_long))


def epochs_to_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({name: epoch_to_timestamp(name) for name in columns})


def timestamps_to_local_time(
    df: DataFrame, columns: Iterable[str], timezone: str
) -> DataFrame:
    return df.withColumns({name: to_local_time(name, timezone) for name in columns})


def clean_names(
    df: DataFrame, column: str, noise_words: Collection[str], into: str
) -> DataFrame:
    """Normalize the text in ``column``, remove noise words and write the result to the ``into`` column."""
    return df.withColumn(into, normalize_text(column)).withColumn(
        into, drop_noise_words(into, noise_words)
    )


def canonicalize_names(
    df: DataFrame, column: str, noise_words: Collection[str], rules: Sequence[AliasRule]
) -> DataFrame:
    """Replace free-text names with their canonical form.

    The text is cleaned in a separate projection, so it is computed once rather than once per rule.
    """
    return clean_names(df, column, noise_words, into=column).withColumn(
        column, match_aliases(column, rules)
    )


def _column_names_of_type(
    fields: Iterable[StructField], types: type | tuple[type, ...]
) -> list[str]:
    return [field.name for field in fields if isinstance(field.dataType, types)]

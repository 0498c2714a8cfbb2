"""Numeric validation and lossless casts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions.logic import ColumnOrName, as_column

_INT64_LIMIT = float(2**63)


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def is_invalid_int64(number: ColumnOrName) -> Column:
    """Return whether a float is fractional, infinite or outside the int64 range. Null and NaN return false."""
    number = as_column(number)
    return number.isNotNull() & ~F.isnan(number) & ~_fits_int64(number)


def whole_number(number: ColumnOrName) -> Column:
    """Cast a float to int64, returning null if it cannot be represented exactly."""
    number = as_column(number)
    return F.when(_fits_int64(number), number.try_cast("long"))


def _fits_int64(number: Column) -> Column:
    return (
        (number >= -_INT64_LIMIT) & (number < _INT64_LIMIT) & (number == F.rint(number))
    )

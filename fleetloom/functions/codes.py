"""Flags and labels derived from small, static lookups."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions.logic import ColumnOrName, as_column


def flag_membership(value: ColumnOrName, members: Collection) -> Column:
    """Return whether the value is in ``members``. Never returns null: a null value matches only if None is a member."""
    is_member = as_column(value).isin(
        [member for member in members if member is not None]
    )
    return F.when(as_column(value).isNull(), None in members).otherwise(is_member)


def flag_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Return 1 if the text ends with ``suffix`` (case-sensitive), otherwise 0. Null input returns 0."""
    return F.when(as_column(text).endswith(suffix), 1).otherwise(0).cast("long")


def decode_codes(code: ColumnOrName, labels: Mapping) -> Column:
    """Map a code to its label, returning null for unmapped codes."""
    if not labels:
        return F.lit(None).cast("string")
    map_args = [F.lit(part) for entry in labels.items() for part in entry]
    return F.try_element_at(F.create_map(*map_args), as_column(code))

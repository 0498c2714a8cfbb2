"""Detect and normalize null-like values."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions.logic import ColumnOrName, as_column, quoted

# Placeholders the source systems use for null strings. Matching is case-sensitive because "Nan" is a valid name.
NULL_TOKENS = ("", "null", "NULL", "Null", "nan", "NaN", "NAN", "none", "None", "NONE")

# Unicode whitespace and the four ASCII separator control characters.
_PADDING = r"[\p{IsWhite_Space}\x1c-\x1f]*+"


def is_null_like(text: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return whether the text is one of ``tokens``, ignoring surrounding whitespace. Null input returns null."""
    token_pattern = "|".join(map(re.escape, tokens)) if tokens else "(?!)"
    return as_column(text).rlike(rf"\A{_PADDING}(?:{token_pattern}){_PADDING}\z")


def nullify_null_tokens(
    text: ColumnOrName, tokens: Sequence[str] = NULL_TOKENS
) -> Column:
    """Replace null-like strings with null, leaving other values and their whitespace unchanged."""
    text = as_column(text)
    return _null_where(is_null_like(text, tokens), text)


def nullify_nan(number: ColumnOrName) -> Column:
    """Replace NaN with null, leaving other values, including infinities, unchanged."""
    number = as_column(number)
    return _null_where(F.isnan(number), number)


def count_nulls(column_names: Iterable[str]) -> Column:
    """Count the null values across the given columns in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in column_names))


def _null_where(condition: Column, value: Column) -> Column:
    # "if" generates less code than "when". On wide tables, this determines whether the JVM compiles the code.
    return F.call_function("if", condition, F.lit(None), value)

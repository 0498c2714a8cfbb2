"""Evaluate polynomials stored as strings, such as ``8.1e-06*x^2 - 0.07*x + 4.5``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions.logic import ColumnOrName, as_column

# One unsigned term: c, c*x or c*x^k.
_TERM = r"\d++(?:\.\d++)?(?:[eE][-+]?\d++)?(?:\*x(?:\^\d)?)?"


def is_polynomial(equation: ColumnOrName) -> Column:
    """Return whether the string consists of terms joined by + or -, with an optional leading sign, ignoring spaces."""
    return _remove_spaces(equation).rlike(rf"\A[-+]?{_TERM}(?:[-+]{_TERM})*+\z")


def evaluate_polynomial(equation: ColumnOrName, x: ColumnOrName) -> Column:
    """Evaluate the polynomial at ``x``, returning null if the equation is malformed or ``x`` is null."""
    x = as_column(x)

    def add_term(acc: Column, term: Column) -> Column:
        coefficient = F.substring_index(term, "*", 1).cast("double")
        exponent = F.when(term.contains("^"), F.substring(term, -1, 1).cast("int"))
        return acc + coefficient * F.pow(
            x, exponent.when(term.endswith("x"), 1).otherwise(0)
        )

    terms = F.regexp_extract_all(_remove_spaces(equation), F.lit(f"[-+]?{_TERM}"), 0)
    return F.when(is_polynomial(equation), F.aggregate(terms, F.lit(0.0), add_term))


def _remove_spaces(equation: ColumnOrName) -> Column:
    return F.replace(as_column(equation), F.lit(" "), F.lit(""))

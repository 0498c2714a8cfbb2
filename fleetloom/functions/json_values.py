"""Extract values from JSON strings, distinguishing missing values from malformed documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetloom.functions.logic import ColumnOrName, as_column, evaluate_once
from fleetloom.functions.numbers import finite_or_null

# Spark accepts single quotes and unquoted NaN by default; the source databases do not.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_OBJECT_START = r"\A\s*\{"
_ARRAY_START = r"\A\s*\["
_NUMBER = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?\z"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_CORRUPT_RECORD_COLUMN = "_broken_document"


def json_member(document: ColumnOrName, key: str) -> Column:
    """Extract a top-level key from a JSON document (case-sensitive; duplicate keys use the last value).

    Pass the result to :func:`member_number` and :func:`member_is_unreadable`. Store it in its own column
    to use both without parsing the document twice.
    """
    document = as_column(document)
    # Wrap non-object JSON in an object so a valid value is treated as missing the key rather than malformed.
    json_object = F.when(document.rlike(_OBJECT_START), document).when(
        document != "", F.concat(F.lit('{"":'), document, F.lit("}"))
    )
    schema = StructType(
        [
            StructField(key, StringType()),
            StructField(_CORRUPT_RECORD_COLUMN, StringType()),
        ]
    )
    parsed = F.from_json(
        json_object,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    return parsed.cast("struct<text: string, broken: string>")


def member_number(member: Column) -> Column:
    """Return the member's numeric value, quoted or unquoted, or null if it is non-numeric or the JSON is malformed."""
    return F.when(member["broken"].isNull(), parse_number(member["text"]))


def member_is_unreadable(member: Column) -> Column:
    """Return true for malformed JSON or any value other than a number, JSON null or "NaN". Never returns null."""
    text = member["text"]
    return member["broken"].isNotNull() | (
        text.isNotNull() & (text != "NaN") & parse_number(text).isNull()
    )


def json_number(document: ColumnOrName, key: str) -> Column:
    """Extract a top-level number from a JSON document. Return null if it is missing; raise if it cannot be parsed."""
    error_msg = F.concat(F.lit(f"Unreadable {key} in: "), as_column(document))
    return evaluate_once(
        json_member(document, key),
        lambda member: F.when(
            member_is_unreadable(member), F.raise_error(error_msg)
        ).otherwise(member_number(member)),
    )


def parse_number(text: Column) -> Column:
    """Parse a JSON number string as a double, returning null if it is invalid or overflows."""
    return F.when(text.rlike(_NUMBER), finite_or_null(text.try_cast("double")))


def parse_json_objects(document: ColumnOrName, field_names: tuple[str, ...]) -> Column:
    """Parse a JSON array of objects into structs with the given string fields. Return null for any other input."""
    document = as_column(document)
    fields = ", ".join(f"`{name}` string" for name in field_names)
    objects = F.from_json(
        F.when(document.rlike(_ARRAY_START), document),
        f"array<struct<{fields}>>",
        _STRICT_JSON_OPTIONS,
    )
    return evaluate_once(
        objects, lambda parsed: F.when(~F.exists(parsed, F.isnull), parsed)
    )


def parse_tagged_members(document: ColumnOrName) -> Column:
    """Parse a JSON object's top-level members into a string map, preserving duplicate keys.

    Returns null unless the input is a valid JSON object. Since 5 and "5" are indistinguishable once parsed as
    strings, every string literal, including keys, is prefixed with a type tag. Decode the entries with
    :func:`strip_tag` and :func:`tagged_json_type`.
    """
    return F.from_json(
        F.regexp_replace(document, _STRING_LITERAL, '"s$1"'),
        "map<string, string>",
        _STRICT_JSON_OPTIONS,
    )


def strip_tag(key: ColumnOrName) -> Column:
    return F.substr(key, F.lit(2))


def tagged_json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a value from :func:`parse_tagged_members`."""
    value = as_column(value)
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )

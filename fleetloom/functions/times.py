"""Epoch conversion, date parsing and time zone helpers. All results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetloom.functions.logic import ColumnOrName, as_column

# Maximum epoch second for nanosecond timestamps (year 2262). Larger values are milliseconds or invalid.
MAX_EPOCH = 9_223_372_036

MICROS_PER_SECOND = 1_000_000

_HAS_ZONE = r":\d+(\.\d*)?\s*[-+A-Za-z]"
_DAY_FIRST_DATE = r"\A(\d\d)/(\d\d)/(\d{4})\z"
_ISO_DATE_OR_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:[0-5]\d(Z|[-+]\d\d:\d\d)?)?\z"
)


def valid_epoch(epoch: ColumnOrName) -> Column:
    """Return the epoch seconds, or null if negative or greater than ``MAX_EPOCH``. Zero is valid."""
    epoch = as_column(epoch)
    return F.when(epoch.between(0, MAX_EPOCH), epoch)


def set_epoch(epoch: ColumnOrName) -> Column:
    """Like :func:`valid_epoch`, but also return null for zero, the source's sentinel for an unset timestamp."""
    epoch = as_column(epoch)
    return F.when(epoch.between(1, MAX_EPOCH), epoch)


def epoch_to_timestamp(epoch: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a timestamp, returning null if they are out of range."""
    return F.timestamp_seconds(valid_epoch(epoch))


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def coerce_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-like string as a timestamp, assuming UTC if it has no time zone. Return null if invalid."""
    text = as_column(text)
    timestamp_ntz = text.try_cast("timestamp_ntz")
    utc_text = F.concat(timestamp_ntz.cast("string"), F.lit("Z"))
    text_with_tz = F.when(
        text.rlike(_HAS_ZONE) & timestamp_ntz.isNotNull(), text
    ).otherwise(utc_text)
    return text_with_tz.try_cast("timestamp")


def parse_date_string(text: ColumnOrName) -> Column:
    """Parse ``dd/MM/yyyy``, or ``yyyy-MM-dd`` with an optional time and offset. Return null for any other input."""
    iso_text = F.regexp_replace(F.trim(as_column(text)), _DAY_FIRST_DATE, "$3-$2-$1")
    return coerce_timestamp(F.regexp_extract(iso_text, _ISO_DATE_OR_TIME, 0))


def to_local_time(timestamp: ColumnOrName, timezone: str) -> Column:
    """Convert a timestamp to local time in ``timezone``, returned as ``TIMESTAMP_NTZ``."""
    # Avoid a cast, which goes through the session time zone and can be ambiguous at a DST transition.
    unix_epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), unix_epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_ntz)


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp. Bucket 0 starts at the Unix epoch."""
    micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(bucket_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, 24 * 60 * 60).cast("int"))


def month_start(timestamp: ColumnOrName, timezone: str = "UTC") -> Column:
    """Return the first day of the timestamp's month in ``timezone``."""
    local_date = (
        utc_day(timestamp)
        if timezone == "UTC"
        else to_local_time(timestamp, timezone).cast("date")
    )
    return F.trunc(local_date, "month")

"""Vehicle status and service period logic shared across jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.config import ACTIVATED, DEACTIVATED, ON_TRIAL
from fleetloom.functions.times import set_epoch


def is_activated() -> Column:
    return F.col("status").eqNullSafe(ACTIVATED)


def get_status_conditions() -> dict[str, Column]:
    """Return mutually exclusive, exhaustive vehicle status conditions, keyed by the names used in reports."""
    status = F.col("status")
    return {
        "activated": status == ACTIVATED,
        "deactivated": status == DEACTIVATED,
        "uat": status == ON_TRIAL,
        "other_status": status.isNull()
        | ~status.isin(ACTIVATED, DEACTIVATED, ON_TRIAL),
    }


def get_service_periods(vehicles: DataFrame) -> DataFrame:
    """Return vehicles that were ever activated, with epochs ``live_from`` and ``live_until`` (null if still active).

    Vehicles whose deactivation time precedes their activation time have an invalid period and are excluded.
    """
    start = F.col("live_from")
    end = F.col("live_until")
    periods = vehicles.withColumns(
        {
            "live_from": set_epoch("activated_at"),
            "live_until": set_epoch("deactivated_at"),
        }
    )
    return periods.filter(start.isNotNull() & (end.isNull() | (end >= start)))

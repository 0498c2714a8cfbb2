"""Vehicle lifecycle reports: activations, retention, lead times and survival.

Vehicles are pre-aggregated by month or day, so window partitions scale with the date range, not the fleet size.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.config import LOCAL_TIMEZONE
from fleetloom.functions.nulls import nullify_null_tokens
from fleetloom.functions.times import timestamp_literal, month_start, set_epoch
from fleetloom.operators.joins import lookup
from fleetloom.operators.quantiles import cumulative_distribution, percentile_of
from fleetloom.plans.profiles.build import get_latest_clients
from fleetloom.plans.vehicles import get_service_periods

_SECONDS_PER_DAY = 24 * 60 * 60
_DAYS_PER_MONTH = 365.2425 / 12


def compute_monthly_fleet(
    vehicles: DataFrame,
    clients: DataFrame,
    first_month: date,
    last_month: date,
    tz: str = LOCAL_TIMEZONE,
) -> DataFrame:
    """Count activations, deactivations and active vehicles by partner and month, including months with no events."""
    partners = get_latest_clients(clients).select(
        F.col("login_id").alias("client_login_id"), "partner_login_id"
    )
    periods = lookup(get_service_periods(vehicles), partners, "client_login_id")
    monthly_counts = _count_active_by_month(
        periods, "partner_login_id", _to_month_index(F.lit(first_month)), last_month, tz
    )
    return monthly_counts.select(
        "partner_login_id",
        _month_index_to_date("month").alias("month_start"),
        "activations",
        "deactivations",
        "active_at_end",
    )


def compute_cohort_retention(
    vehicles: DataFrame, last_month: date, tz: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Compute month-end retention for each monthly activation cohort, starting with its activation month."""
    periods = get_service_periods(vehicles).withColumn(
        "cohort", _to_local_month_index("live_from", tz)
    )
    return _count_active_by_month(
        periods, "cohort", F.col("cohort"), last_month, tz
    ).select(
        _month_index_to_date("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        F.col("group_size").alias("cohort_size"),
        F.col("active_at_end").alias("retained"),
        (F.col("active_at_end") / F.col("group_size")).alias("retention"),
    )


def _count_active_by_month(
    periods: DataFrame, group_col: str, first_index: Column, last_month: date, tz: str
) -> DataFrame:
    """Count activations, deactivations and active vehicles by group and ``month`` index, from ``first_index`` on."""
    start_month = _to_local_month_index("live_from", tz)
    end_month = _to_local_month_index("live_until", tz)
    event_counts = (
        periods.select(
            group_col,
            F.posexplode(F.array(start_month, end_month)).alias("ends", "busy_month"),
        )
        .filter(F.isnotnull("busy_month"))
        .groupBy(group_col, "busy_month")
        .agg(
            F.count_if(F.col("ends") == 0).alias("came"),
            F.count_if(F.col("ends") == 1).alias("went"),
        )
    )
    # Forward-fill months with no events. Each group's first row also generates the months before its first event.
    month = F.col("month")
    event_month = F.col("busy_month")
    last_index = _to_month_index(F.lit(last_month))
    window = Window.partitionBy(group_col).orderBy(event_month)
    window_columns = {
        "group_size": F.sum("came").over(Window.partitionBy(group_col)),
        "live": F.sum(F.col("came") - F.col("went")).over(window),
        "since": F.when(F.row_number().over(window) == 1, first_index).otherwise(
            F.greatest(event_month, first_index)
        ),
        "until": F.least(F.lead(event_month).over(window) - 1, last_index),
    }
    return (
        event_counts.withColumns(window_columns)
        .withColumn(
            "month",
            F.explode(
                F.when(F.col("since") <= F.col("until"), F.sequence("since", "until"))
            ),
        )
        .select(
            group_col,
            "group_size",
            month,
            F.when(month == event_month, F.col("came"))
            .otherwise(0)
            .alias("activations"),
            F.when(month == event_month, F.col("went"))
            .otherwise(0)
            .alias("deactivations"),
            F.when(month >= event_month, F.col("live"))
            .otherwise(0)
            .alias("active_at_end"),
        )
    )


def compute_lead_times(
    vehicles: DataFrame,
    group_cols: Sequence[str] = ("solution_type", "vehicle_type"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute the mean and exact percentiles of creation-to-activation lead time per group, in seconds."""
    lead_time = set_epoch("activated_at") - set_epoch("created_at")
    lead_times = vehicles.filter(lead_time >= 0).select(
        *[nullify_null_tokens(name).alias(name) for name in group_cols],
        lead_time.alias("wait"),
    )
    return (
        cumulative_distribution(lead_times, group_cols, "wait")
        .groupBy(*group_cols)
        .agg(
            F.sum("occurrences").alias("vehicles"),
            (
                F.sum(F.col("wait").cast("double") * F.col("occurrences"))
                / F.sum("occurrences")
            ).alias("mean_seconds"),
            *[
                percentile_of("wait", percent).alias(f"p{percent}_seconds")
                for percent in percentiles
            ],
        )
    )


def estimate_survival_curves(
    vehicles: DataFrame, cutoff: datetime, group_col: str = "solution_type"
) -> DataFrame:
    """Estimate a Kaplan-Meier curve per group: the share of vehicles that stay active beyond ``days_live`` days.

    Vehicles still active at ``cutoff`` are right-censored: they count as at risk until then, but never as ended.
    """
    observed_until = F.unix_seconds(timestamp_literal(cutoff))
    days_live = F.floor(
        (F.least("live_until", observed_until) - F.col("live_from")) / _SECONDS_PER_DAY
    ).cast("int")
    durations = (
        get_service_periods(vehicles)
        .filter(F.col("live_from") < observed_until)
        .groupBy(
            nullify_null_tokens(group_col).alias(group_col),
            days_live.alias("days_live"),
        )
        .agg(
            F.count("*").alias("leaving"),
            F.count_if(F.col("live_until") < observed_until).alias("ended"),
        )
    )
    window = Window.partitionBy(group_col)
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        window.orderBy("days_live")
    )
    return (
        durations.withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(F.desc("days_live")))
        )
        .filter(F.col("ended") > 0)
        .select(group_col, "days_live", "at_risk", "ended", survival.alias("survival"))
    )


def _to_month_index(first_day: Column) -> Column:
    """Convert the first day of a month to the number of months since January 1970."""
    return F.rint(F.unix_date(first_day) / _DAYS_PER_MONTH).cast("int")


def _to_local_month_index(epoch_col: str, tz: str) -> Column:
    return _to_month_index(month_start(F.timestamp_seconds(epoch_col), tz))


def _month_index_to_date(index_col: str) -> Column:
    return F.add_months(F.lit(date(1970, 1, 1)), index_col)

"""Data quality checks that run before a refresh writes to its target.

Each check returns the columns ``check_name``, ``subject``, ``checked_rows``, ``bad_rows`` and ``blocks_run``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.config import ProfileConfig
from fleetloom.functions.numbers import is_invalid_int64
from fleetloom.operators.joins import semi_join
from fleetloom.operators.totals import row_counts
from fleetloom.plans.profiles.layout import BACK_OFFICE_TABLES, INTEGER_COLUMNS
from fleetloom.plans.profiles.links import filter_partner
from fleetloom.plans.settings.thresholds import (
    UNREADABLE,
    get_current_thresholds,
    with_threshold,
)
from fleetloom.sources.catalog import Tables


def run_all_checks(sources: Tables, config: ProfileConfig) -> DataFrame:
    """Run all refresh checks, plus a non-blocking check for unparseable thresholds in superseded settings."""
    settings = sources["vehicle_algo_details"]
    # Count superseded versions as all minus latest, to avoid distinguishing the latest record from its duplicates.
    is_latest = F.col("newest")
    is_invalid = F.col("outcome") == UNREADABLE
    all_versions = with_threshold(settings).select(
        "outcome", F.lit(False).alias("newest")
    )
    latest = get_current_thresholds(settings).select(
        "outcome", F.lit(True).alias("newest")
    )
    checks = F.array(
        _build_check_result(
            "readable_threshold",
            F.lit("newest"),
            F.count_if(is_latest),
            F.count_if(is_latest & is_invalid),
        ),
        _build_check_result(
            "readable_threshold",
            F.lit("superseded"),
            F.count_if(~is_latest) - F.count_if(is_latest),
            F.count_if(~is_latest & is_invalid) - F.count_if(is_latest & is_invalid),
            blocks=F.lit(False),
        ),
    )
    threshold_results = (
        all_versions.unionByName(latest)
        .agg(checks.alias("findings"))
        .select(F.inline("findings"))
    )
    return check_sources(sources, config).unionByName(threshold_results)


def check_thresholds(thresholds: DataFrame) -> DataFrame:
    """Check that every device's current threshold can be parsed. A failure blocks the refresh."""
    check = _build_check_result(
        "readable_threshold",
        F.lit("newest"),
        F.count("*"),
        F.count_if(F.col("outcome") == UNREADABLE),
    )
    return thresholds.agg(check.alias("finding")).select("finding.*")


def check_sources(sources: Tables, config: ProfileConfig) -> DataFrame:
    """Run the blocking checks for empty back-office tables and invalid integers in the partner's vehicles."""
    clients = filter_partner(sources["client_details"], config.partner_id)
    # An empty back-office table means a broken extract; loading it would wipe good data from the profile.
    counts = row_counts(
        {name: sources[name] for name in BACK_OFFICE_TABLES}
        | {"client_details": clients}
    )
    not_empty_check = _build_check_result(
        "not_empty",
        F.col("table_name"),
        F.col("row_count"),
        F.lit(0),
        F.col("row_count") == 0,
    )
    logins = clients.select(F.col("login_id").alias("client_login_id"))
    integer_results = _check_integer_columns(
        sources["entities"], logins if config.null_keys_match else logins.dropna()
    )
    return (
        counts.select(not_empty_check.alias("finding"))
        .select("finding.*")
        .unionByName(integer_results)
    )


def _check_integer_columns(vehicles: DataFrame, logins: DataFrame) -> DataFrame:
    checks = [
        _build_check_result(
            "whole_number",
            F.lit(name),
            F.count("*"),
            F.count_if(is_invalid_int64(name)),
        )
        for name in INTEGER_COLUMNS
    ]
    return (
        semi_join(vehicles, logins, ["client_login_id"])
        .agg(F.array(*checks).alias("findings"))
        .select(F.inline("findings"))
    )


def _build_check_result(
    name: str,
    subject: Column,
    checked_rows: Column,
    bad_rows: Column,
    blocks: Column | None = None,
) -> Column:
    bad_rows = F.zeroifnull(bad_rows).cast("long")
    return F.struct(
        F.lit(name).alias("check_name"),
        subject.alias("subject"),
        F.zeroifnull(checked_rows).alias("checked_rows"),
        bad_rows.alias("bad_rows"),
        (bad_rows > 0 if blocks is None else blocks).alias("blocks_run"),
    )

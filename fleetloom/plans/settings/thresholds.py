"""Select each device's current settings version and parse its threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.config import THRESHOLD_KEY
from fleetloom.functions.json_values import (
    json_member,
    member_is_unreadable,
    member_number,
)
from fleetloom.operators.ranking import latest_per_key

OK = "ok"
MISSING = "missing"
UNREADABLE = "unreadable"


def get_current_settings(settings: DataFrame) -> DataFrame:
    """Return each device's latest version, breaking ties deterministically by lowest ``created_at``, then JSON text."""
    order_by = [
        F.desc_nulls_last("updated_at"),
        F.asc_nulls_last("created_at"),
        F.asc_nulls_last("algo_params"),
    ]
    return latest_per_key(settings, ["uniqueid"], order_by)


def latest_version_agg() -> Column:
    """Return an aggregate expression that selects the same version as :func:`get_current_settings`, as a struct."""
    sort_key = F.struct(
        F.isnull("updated_at").alias("undated"),
        (-F.unix_micros("updated_at")).alias("age"),
        F.isnull("created_at").alias("creation_unknown"),
        "created_at",
        F.isnull("algo_params").alias("blank"),
        "algo_params",
        "updated_at",
    )
    return F.min(sort_key)


def with_threshold(settings: DataFrame) -> DataFrame:
    """Add ``overall_threshold`` and its parse ``outcome``. The threshold is null unless the outcome is "ok"."""
    member = F.col("_member")
    threshold = F.col("overall_threshold")
    outcome = (
        F.when(threshold.isNotNull(), OK)
        .when(member_is_unreadable(member), UNREADABLE)
        .otherwise(MISSING)
    )
    return (
        settings.withColumn("_member", json_member("algo_params", THRESHOLD_KEY))
        .withColumn("overall_threshold", member_number(member))
        .withColumn("outcome", outcome)
        .drop("_member")
    )


def get_current_thresholds(settings: DataFrame) -> DataFrame:
    """Return ``uniqueid``, ``overall_threshold`` and ``outcome`` per device, parsing only current versions."""
    return with_threshold(get_current_settings(settings)).select(
        "uniqueid", "overall_threshold", "outcome"
    )


def readable_threshold(device_id_col: str) -> Column:
    """Return ``overall_threshold``, failing the job with the device ID if the value is unreadable."""
    error_message = F.concat_ws(
        " ",
        F.lit(f"Unreadable {THRESHOLD_KEY} in the current settings of device"),
        device_id_col,
    )
    return F.when(
        F.col("outcome") == UNREADABLE, F.raise_error(error_message)
    ).otherwise(F.col("overall_threshold"))

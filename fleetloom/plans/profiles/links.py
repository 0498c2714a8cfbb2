"""Joins that enrich a vehicle with its client, SIM, device, calibrations and settings.

Join keys are compared before any cleaning, and no table is filtered by status. ``keys_from`` is the base
table of the left side, before any joins. Hot keys are detected on that table unless ``hot_keys``, which is
keyed by source column name, already provides them.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.config import DEFAULT_THRESHOLD
from fleetloom.functions.codes import flag_suffix
from fleetloom.operators.cleaning import fill_default
from fleetloom.operators.columns import drop_columns, rename_columns
from fleetloom.operators.joins import enrich, lookup, replace_with_label
from fleetloom.plans.settings.thresholds import readable_threshold

DEVICE_KEY = "device_unique_id_fk"
SPREADSHEET_SUFFIX = ".xlsx"

HotKeys = Mapping[str, Sequence]
UNKNOWN_HOT_KEYS: HotKeys = MappingProxyType({})


def filter_partner(clients: DataFrame, partner_id: int | None) -> DataFrame:
    """Filter clients to one partner, or return all clients if ``partner_id`` is None."""
    return (
        clients
        if partner_id is None
        else clients.filter(F.col("partner_login_id") == partner_id)
    )


def resolve_zonal_manager(
    clients: DataFrame, users: DataFrame, hot_keys: HotKeys = UNKNOWN_HOT_KEYS
) -> DataFrame:
    usernames = users.select("id", "username")
    return replace_with_label(
        clients, "zonal_manager", usernames, hot_keys=hot_keys.get("zonal_manager")
    )


def resolve_account_manager(
    clients: DataFrame,
    users: DataFrame,
    keys_from: DataFrame | None = None,
    hot_keys: HotKeys = UNKNOWN_HOT_KEYS,
) -> DataFrame:
    column = "key_account_manager"
    usernames = users.select("id", "username")
    return replace_with_label(
        clients, column, usernames, keys_from=keys_from, hot_keys=hot_keys.get(column)
    )


def resolve_managers(
    clients: DataFrame, users: DataFrame, hot_keys: HotKeys = UNKNOWN_HOT_KEYS
) -> DataFrame:
    """Replace both manager ids with usernames. Unmatched ids become null."""
    return resolve_account_manager(
        resolve_zonal_manager(clients, users, hot_keys), users, clients, hot_keys
    )


def join_client(
    vehicles: DataFrame,
    clients: DataFrame,
    null_keys_match: bool = True,
    hot_keys: HotKeys = UNKNOWN_HOT_KEYS,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner join vehicles to clients on login id, one row per match. This join restricts a profile to a partner."""
    key = "client_login_id"
    clients = rename_columns(clients, {"id": "client_id", "login_id": key})
    skew_kwargs = _get_hot_key_kwargs(hot_keys, key, "login_id")
    return enrich(
        vehicles,
        clients,
        key,
        key,
        "inner",
        "_client",
        null_keys_match,
        keys_from=keys_from,
        **skew_kwargs
    )


def join_sim(
    vehicles: DataFrame,
    sims: DataFrame,
    keys_from: DataFrame | None = None,
    hot_keys: HotKeys = UNKNOWN_HOT_KEYS,
) -> DataFrame:
    """Add the columns of each vehicle's primary SIM and a ``sim_found`` flag."""
    sims = rename_columns(sims, {"id": "sim_id"}).select(
        F.lit(True).alias("sim_found"), "*"
    )
    joined = lookup(
        vehicles,
        sims,
        "sim_id",
        suffix="_sim",
        keys_from=keys_from,
        hot_keys=hot_keys.get("sim_id"),
    )
    return fill_default(joined, {"sim_found": False})


def join_service_provider(df: DataFrame, providers: DataFrame) -> DataFrame:
    """Add ``service_provider_name`` by joining on ``service_provider_id``."""
    names = providers.select(
        F.col("id").alias("service_provider_id"),
        F.col("name").alias("service_provider_name"),
    )
    return lookup(df, names, "service_provider_id")


def join_fuel_calibration(
    vehicles: DataFrame,
    calibrations: DataFrame,
    keys_from: DataFrame | None = None,
    hot_keys: HotKeys = UNKNOWN_HOT_KEYS,
) -> DataFrame:
    """Join vehicles to calibrations, one row per match, flagging spreadsheets in ``calibration_file_encoded``.

    Vehicle ids are unique unless an earlier join fanned out, so only those in ``hot_keys`` are treated as skewed.
    """
    key = "entity_id"
    calibrations = rename_columns(
        calibrations, {"id": "fuel_calibration_id", "vehicle_id": key}
    )
    skew_kwargs = _get_hot_key_kwargs({key: (), **hot_keys}, key, "vehicle_id")
    joined = enrich(
        vehicles,
        calibrations,
        key,
        key,
        suffix="_fuel",
        null_keys_match=False,
        keys_from=keys_from,
        **skew_kwargs
    )
    return joined.withColumn(
        "calibration_file_encoded",
        flag_suffix("calibration_filename", SPREADSHEET_SUFFIX),
    )


def join_device(
    vehicles: DataFrame,
    devices: DataFrame,
    null_keys_match: bool = True,
    keys_from: DataFrame | None = None,
    hot_keys: HotKeys = UNKNOWN_HOT_KEYS,
) -> DataFrame:
    """Left join vehicles to device records, one row per match, and add a ``device_found`` flag."""
    records = rename_columns(devices, {"unique_device_id": DEVICE_KEY}).select(
        F.lit(True).alias("device_found"), "*"
    )
    skew_kwargs = _get_hot_key_kwargs(hot_keys, DEVICE_KEY, "unique_device_id")
    joined = enrich(
        vehicles,
        records,
        DEVICE_KEY,
        DEVICE_KEY,
        "left",
        "_device",
        null_keys_match,
        keys_from=keys_from,
        **skew_kwargs
    )
    return fill_default(joined, {"device_found": False})


def join_device_model(
    df: DataFrame, models: DataFrame, hot_keys: HotKeys = UNKNOWN_HOT_KEYS
) -> DataFrame:
    """Add ``model_name`` and ``devicetype`` by joining on ``device_model_id``."""
    model_lookup = models.select(
        F.col("id").alias("device_model_id"), "model_name", "devicetype"
    )
    return lookup(
        df, model_lookup, "device_model_id", hot_keys=hot_keys.get("device_model_id")
    )


def join_latest_threshold(
    vehicles: DataFrame,
    thresholds: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    null_keys_match: bool = True,
    keys_from: DataFrame | None = None,
    hot_keys: HotKeys = UNKNOWN_HOT_KEYS,
) -> DataFrame:
    """Add the device's current ``overall_threshold``, falling back to ``default``, and an ``is_default`` flag.

    The device need not be registered. An unparseable threshold fails the job only if a vehicle uses it.
    """
    thresholds = rename_columns(thresholds, {"uniqueid": DEVICE_KEY})
    joined = (
        lookup(
            vehicles,
            thresholds,
            DEVICE_KEY,
            "left",
            null_keys_match,
            keys_from=keys_from,
            hot_keys=hot_keys.get(DEVICE_KEY),
        )
        .withColumn("overall_threshold", readable_threshold(DEVICE_KEY))
        .withColumn("is_default", F.isnull("overall_threshold"))
    )
    return fill_default(
        drop_columns(joined, ["outcome"]), {"overall_threshold": default}
    )


def _get_hot_key_kwargs(
    hot_keys: HotKeys, left_key: str, right_key: str
) -> dict[str, Sequence | None]:
    return {
        "hot_keys": hot_keys.get(left_key),
        "right_hot_keys": hot_keys.get(right_key),
    }

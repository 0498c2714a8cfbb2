"""Purge closed client accounts, and the records used only by them, from stored extracts."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.concurrency import run_concurrently
from fleetloom.errors import SinkError
from fleetloom.operators.columns import union_all
from fleetloom.operators.joins import lookup
from fleetloom.plans.profiles.layout import JOIN_KEYS
from fleetloom.plans.profiles.links import DEVICE_KEY
from fleetloom.sinks.published import PublishedTable
from fleetloom.storage import materialized

# Purge dependent tables first, so that a rerun after an interruption can still derive the keys to delete.
_PURGE_ORDER = (
    (
        "fuel_calibration_detail",
        "sim_details",
        "device_details",
        "vehicle_algo_details",
    ),
    ("entities",),
    ("client_details",),
)
PURGED_TABLES = tuple(name for names in _PURGE_ORDER for name in names)

# Per table, the foreign key through which a retained row may reference a closed account.
_ACCOUNT_COLUMNS = {
    "fuel_calibration_detail": "client_login_id",
    "sim_details": "owner_login_id",
    "device_details": "owner_login_id",
    "client_details": "reseller_login_id",
}


def purge_closed_accounts(tables: Mapping[str, PublishedTable]) -> DataFrame:
    """Rewrite the six tables without closed accounts, i.e. logins whose client rows all have status 0.

    The delete cascades to the account's vehicles, their calibrations, and the SIMs, devices and settings that no
    other vehicle uses. References to the account in retained rows are set to null. Returns, per table, this run's
    ``erased_rows`` and ``unlinked_rows``, and the ``kept_rows`` and ``kept_keys`` now stored. The purge is
    idempotent, and rerunning it completes an interrupted run.

    Raises:
        SinkError: The tables are purged, but older loads still hold erased rows. Loads written through ``tables``
            are removed here. Loads from earlier runs are never deleted by this library, so the error lists them.
    """
    spark, purge_counts = tables["entities"].spark, {}
    with ExitStack() as stack:

        def materialize_keys(keys: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(spark, keys, "erased-keys"))

        clients = tables["client_details"].read()
        closed_logins = materialize_keys(
            _get_orphaned_keys(
                clients.withColumn("erased", F.col("status").eqNullSafe(0)), "login_id"
            )
        )
        vehicles = (
            tables["entities"]
            .read()
            .select("entity_id", "client_login_id", "sim_id", "sim_id2", DEVICE_KEY)
        )
        vehicles = materialize_keys(
            _flag_matching_rows(vehicles, "client_login_id", closed_logins, "erased")
        )
        vehicle_ids = vehicles.filter("erased").select("entity_id")
        device_ids = materialize_keys(_get_orphaned_keys(vehicles, DEVICE_KEY))
        keys_to_purge = {
            "client_details": closed_logins,
            "entities": vehicle_ids,
            "fuel_calibration_detail": vehicle_ids,
            "sim_details": materialize_keys(
                _get_orphaned_keys(vehicles, "sim_id", "sim_id2")
            ),
            "device_details": device_ids,
            "vehicle_algo_details": device_ids,
        }
        for table_names in _PURGE_ORDER:
            purge_counts |= run_concurrently(
                spark,
                table_names,
                lambda name: _purge_table(
                    name, tables[name], keys_to_purge[name], closed_logins
                ),
            )
    if stale_folders := [
        folder for name in PURGED_TABLES for folder in tables[name].unused_folders()
    ]:
        raise SinkError(
            f"The purge is complete once these older loads are deleted: {', '.join(stale_folders)}"
        )
    return union_all(purge_counts.values())


def _get_orphaned_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the non-null values of ``columns`` that appear only in rows flagged ``erased``."""
    key_references = df.select(
        F.explode(F.array_compact(F.array(*columns))).alias("key"), "erased"
    )
    return (
        key_references.groupBy("key")
        .agg(F.every("erased").alias("erased"))
        .filter("erased")
        .select("key")
    )


def _flag_matching_rows(
    df: DataFrame,
    join_key: str,
    keys: DataFrame,
    flag_column: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    flagged_keys = keys.toDF(join_key).withColumn(flag_column, F.lit(True))
    return lookup(df, flagged_keys, join_key, keys_from=keys_from).fillna(
        {flag_column: False}
    )


def _purge_table(
    name: str, table: PublishedTable, keys_to_purge: DataFrame, closed_logins: DataFrame
) -> DataFrame:
    """Delete matching rows, nullify references to closed accounts, and return the table's purge counts."""
    df = table.read()
    flagged = _flag_matching_rows(df, JOIN_KEYS[name], keys_to_purge, "erased")
    if account_column := _ACCOUNT_COLUMNS.get(name):
        flagged = _flag_matching_rows(
            flagged, account_column, closed_logins, "unlinked", keys_from=df
        )
        flagged = flagged.withColumn(
            account_column, F.when(~F.col("unlinked"), F.col(account_column))
        )
    else:
        flagged = flagged.withColumn("unlinked", F.lit(False))
    erased_count, unlinked_count = flagged.agg(
        F.count_if("erased"), F.count_if(F.col("unlinked") & ~F.col("erased"))
    ).first()
    if erased_count or unlinked_count:
        table.replace(flagged.filter(~F.col("erased")).select(*df.columns))
    table.erase_own_unused()
    return table.read().agg(
        F.lit(name).alias("table_name"),
        F.lit(erased_count).cast("long").alias("erased_rows"),
        F.count("*").alias("kept_rows"),
        F.lit(unlinked_count).cast("long").alias("unlinked_rows"),
        F.count_distinct(JOIN_KEYS[name]).alias("kept_keys"),
    )

"""Audit referential integrity between source tables. Rows are counted by key before joining to avoid fan-out."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.columns import union_all
from fleetloom.operators.joins import enrich, lookup
from fleetloom.sources.catalog import Tables


class ForeignKey(NamedTuple):
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str = "id"


SOURCE_FOREIGN_KEYS = (
    ForeignKey("entities", "client_login_id", "client_details", "login_id"),
    ForeignKey("entities", "sim_id", "sim_details"),
    ForeignKey("entities", "device_unique_id_fk", "device_details", "unique_device_id"),
    ForeignKey("client_details", "zonal_manager", "staff_users"),
    ForeignKey("client_details", "key_account_manager", "staff_users"),
    ForeignKey("sim_details", "service_provider_id", "service_providers"),
    ForeignKey("device_details", "device_model_id", "device_models"),
    ForeignKey("fuel_calibration_detail", "vehicle_id", "entities", "entity_id"),
    ForeignKey(
        "vehicle_algo_details", "uniqueid", "device_details", "unique_device_id"
    ),
)


def audit_foreign_keys(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = SOURCE_FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the child rows with a null key, no parent row or multiple parent rows."""
    return union_all(_audit_foreign_key(tables, fk) for fk in foreign_keys)


def _audit_foreign_key(tables: Tables, fk: ForeignKey) -> DataFrame:
    child_df = tables[fk.child_table].select(
        F.col(fk.child_column).alias("key"), F.lit(True).alias("is_child")
    )
    parent_df = tables[fk.parent_table].select(
        F.col(fk.parent_column).alias("key"), F.lit(False).alias("is_child")
    )
    is_orphan = F.isnotnull("key") & (F.col("parents") == 0)

    def count_child_rows(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("children"))))

    return (
        child_df.unionByName(parent_df.dropna())
        .groupBy("key")
        .agg(
            F.count_if("is_child").alias("children"),
            F.count_if(~F.col("is_child")).alias("parents"),
        )
        .agg(
            F.lit(fk.child_table).alias("child_table"),
            F.lit(fk.child_column).alias("child_column"),
            count_child_rows(F.lit(True)).alias("child_rows"),
            count_child_rows(F.isnull("key")).alias("null_rows"),
            count_child_rows(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            count_child_rows(F.col("parents") > 1).alias("ambiguous_rows"),
        )
    )


def profile_fanout(tables: Tables) -> DataFrame:
    """Return vehicles that the profile joins would drop, duplicate or match to unrelated rows on a null key."""
    vehicles = tables["entities"].select(
        "entity_id", "client_login_id", "device_unique_id_fk"
    )
    join_specs = {
        "client_rows": ("client_login_id", "client_details", "login_id"),
        "calibration_rows": ("entity_id", "fuel_calibration_detail", "vehicle_id"),
        "device_rows": ("device_unique_id_fk", "device_details", "unique_device_id"),
    }
    match_counts = vehicles
    for count_col, (left_key, table, right_key) in join_specs.items():
        key_counts = (
            tables[table]
            .groupBy(F.col(right_key).alias(left_key))
            .agg(F.count("*").alias(count_col))
        )
        match_counts = lookup(
            match_counts, key_counts, left_key, null_keys_match=True, keys_from=vehicles
        )
    clients, calibrations, devices = map(F.col, join_specs)
    null_matched = (F.isnull("client_login_id") & (clients > 0)) | (
        F.isnull("device_unique_id_fk") & (devices > 0)
    )
    profile_rows = (
        clients * F.greatest(calibrations, F.lit(1)) * F.greatest(devices, F.lit(1))
    )
    return (
        match_counts.fillna(0, list(join_specs))
        .select(
            "entity_id",
            *join_specs,
            profile_rows.alias("profile_rows"),
            null_matched.alias("null_matched")
        )
        .filter((F.col("profile_rows") != 1) | F.col("null_matched"))
    )


def ownership_mismatches(tables: Tables) -> DataFrame:
    """Return SIMs, devices and calibrations whose owner account differs from their vehicle's."""
    vehicles = tables["entities"].filter(F.isnotnull("client_login_id"))
    asset_specs = {
        "sim": ("sim_id", "sim_details", "id", "owner_login_id"),
        "device": (
            "device_unique_id_fk",
            "device_details",
            "unique_device_id",
            "owner_login_id",
        ),
        "calibration": (
            "entity_id",
            "fuel_calibration_detail",
            "vehicle_id",
            "client_login_id",
        ),
    }
    ownership_dfs = []
    for asset, (join_key, table, asset_key, owner_col) in asset_specs.items():
        owners = tables[table].groupBy(
            F.col(asset_key).alias(join_key), F.col(owner_col).alias("booked_to")
        )
        owners = owners.agg(
            F.lit(asset).alias("asset"), F.count("*").alias("asset_rows")
        )
        joined_df = enrich(
            vehicles, owners, join_key, join_key, "inner", null_keys_match=False
        )
        ownership_dfs.append(
            joined_df.select(
                "entity_id", "asset", "booked_to", "client_login_id", "asset_rows"
            )
        )
    return union_all(ownership_dfs).filter(
        F.col("booked_to") != F.col("client_login_id")
    )

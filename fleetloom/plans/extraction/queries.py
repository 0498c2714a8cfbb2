"""Predefined queries that run the extraction jobs on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from fleetloom.concurrency import run_concurrently
from fleetloom.plans.defaults import (
    PARTNER_ID,
    PROFILE_CONFIG,
    RUN_TIME,
    copy_checkpoint_log,
    create_scratch_table,
)
from fleetloom.plans.extraction.purge import PURGED_TABLES, purge_closed_accounts
from fleetloom.plans.profiles.layout import JOIN_KEYS, build_profile_catalog
from fleetloom.sources.catalog import read_extract, read_query, stage_sources
from fleetloom.sources.parquet import ParquetFolder
from fleetloom.storage import create_scratch_folder

PARTNER_CLIENTS = f"""
    SELECT id AS client_id, login_id AS client_loginid, client_name, pincode, zone,
           zonal_manager, key_account_manager, total_potential_vehicles
    FROM client_details
    WHERE partner_login_id = {PARTNER_ID}
"""


def source_query_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the partner's clients using SQL that runs unchanged on a database or on stored extracts."""
    return read_query(spark, ParquetFolder(data_dir), PARTNER_CLIENTS)


def closed_account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge closed accounts and records used only by them from copies of the extracts, and return the counts."""
    copies = {name: create_scratch_table(spark, name) for name in PURGED_TABLES}
    run_concurrently(
        spark,
        copies,
        lambda name: copies[name].replace(read_extract(spark, data_dir, name)),
    )
    return purge_closed_accounts(copies)

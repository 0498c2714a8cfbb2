"""DuckDB reference SQL for the extraction queries."""

from fleetloom.plans.sql import epoch_to_timestamp, to_utc

_JOIN_KEYS = {
    "entities": "entity_id",
    "client_details": "login_id",
    "staff_users": "id",
    "sim_details": "id",
    "service_providers": "id",
    "device_details": "unique_device_id",
    "device_models": "id",
    "fuel_calibration_detail": "vehicle_id",
    "vehicle_algo_details": "uniqueid",
}

STAGED_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
           count(*) - count({key}) AS null_keys
    FROM {table} {"WHERE partner_login_id = 7001" if table == "client_details" else ""}
    """ for table, key in _JOIN_KEYS.items())

CLIENTS_OF_PARTNER = """
    SELECT id AS client_id, login_id AS client_loginid, client_name, pincode, zone, zonal_manager,
           key_account_manager, total_potential_vehicles
    FROM client_details WHERE partner_login_id = 7001
"""

VEHICLES_EDITED_SINCE_CHECKPOINT = f"""
    SELECT entity_id, edited AS updated_at, if(edited IS NULL, 'undated', 'edited') AS reason, since
    FROM (
        SELECT entity_id, {epoch_to_timestamp("updated_at")} AS edited,
               (SELECT max({to_utc("last_sync_ts")}) FROM etl_checkpoints
                WHERE job_name = 'profile_cdc' AND table_name = 'entities') AS since
        FROM entities
    )
    WHERE coalesce(edited >= date_trunc('second', since), true)
"""

# Per purged table: the delete predicate, and the foreign key through which a retained row may reference a closed account.
_PURGE_RULES = {
    "client_details": ("login_id IN (FROM closed)", "reseller_login_id"),
    "entities": ("client_login_id IN (FROM closed)", "NULL"),
    "fuel_calibration_detail": (
        "vehicle_id IN (SELECT entity_id FROM vehicles WHERE erased)",
        "client_login_id",
    ),
    "sim_details": ("id IN (FROM sims)", "owner_login_id"),
    "device_details": ("unique_device_id IN (FROM devices)", "owner_login_id"),
    "vehicle_algo_details": ("uniqueid IN (FROM devices)", "NULL"),
}

PURGE_COUNTS = """
    WITH closed AS (
        SELECT login_id FROM client_details WHERE login_id IS NOT NULL
        EXCEPT SELECT login_id FROM client_details WHERE status IS DISTINCT FROM 0),
    vehicles AS (SELECT *, (client_login_id IN (FROM closed)) IS TRUE AS erased FROM entities),
    sims AS (
        SELECT unnest([sim_id, sim_id2]) FROM vehicles WHERE erased
        EXCEPT SELECT unnest([sim_id, sim_id2]) FROM vehicles WHERE NOT erased),
    devices AS (
        SELECT device_unique_id_fk FROM vehicles WHERE erased
        EXCEPT SELECT device_unique_id_fk FROM vehicles WHERE NOT erased)
""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) FILTER (erased) AS erased_rows, count(*) FILTER (NOT erased) AS kept_rows,
           count(*) FILTER (NOT erased AND linked) AS unlinked_rows,
           count(DISTINCT {_JOIN_KEYS[table]}) FILTER (NOT erased) AS kept_keys
    FROM (SELECT *, ({delete_predicate}) IS TRUE AS erased, {account_column} IN (FROM closed) AS linked FROM {table})
    """ for table, (delete_predicate, account_column) in _PURGE_RULES.items()
)

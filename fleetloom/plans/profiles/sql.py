"""DuckDB SQL that defines the expected results of the profile queries."""

from fleetloom.plans import sql
from fleetloom.plans.profiles.layout import PROFILE_COLUMNS
from fleetloom.plans.sql import (
    CURRENT_SETTINGS,
    NULL_COUNT,
    RUN_TIME,
    to_ist,
    epoch_to_timestamp,
    not_nan,
    scrubbed,
    to_utc,
)
from fleetloom.sources.schemas import (
    CLIENT_DETAILS,
    DEVICE_MODELS,
    DOUBLE,
    ENTITIES,
    FUEL_CALIBRATION_DETAIL,
    TEXT,
)

_PARTNER_CLIENTS = "(FROM client_details WHERE partner_login_id = 7001)"

_DERIVED = {
    "created_at_entity": epoch_to_timestamp("e.created_at"),
    "updated_at_entity": epoch_to_timestamp("e.updated_at"),
    "activated_at": epoch_to_timestamp("e.activated_at"),
    "deactivated_at": epoch_to_timestamp("e.deactivated_at"),
    "invoice_date": epoch_to_timestamp("e.invoice_date"),
    "status": sql.status_label("e.status"),
    "manufacturing_year": f"({not_nan('e.manufacturing_year')})::BIGINT",
    "no_of_wheels": f"({not_nan('e.no_of_wheels')})::BIGINT",
    "maker_description": scrubbed("e.maker"),
    "client_name_client": scrubbed("c.client_name"),
    "created_at_client": epoch_to_timestamp("c.created_at"),
    "updated_at_client": epoch_to_timestamp("c.updated_at"),
    "service_provider_name": scrubbed("p.name"),
    "zonal_manager_client": scrubbed("zonal.username"),
    "key_account_manager_client": scrubbed("account.username"),
    "calibration_file_encoded": sql.is_spreadsheet("f.calibration_filename"),
    "overall_threshold": "coalesce(t.threshold, 12)",
    "is_bowser_vehicle": sql.is_bowser("e.device_unique_id_fk"),
    "created_at": RUN_TIME,
    "updated_at": RUN_TIME,
}


def _build_passthrough_expr(column: str) -> str:
    schemas = {
        "e": ENTITIES,
        "c": CLIENT_DETAILS,
        "f": FUEL_CALIBRATION_DETAIL,
        "m": DEVICE_MODELS,
    }
    alias = next(alias for alias, schema in schemas.items() if column in schema.names)
    clean_fn = {TEXT: scrubbed, DOUBLE: not_nan}.get(
        schemas[alias][column].dataType, str
    )
    return clean_fn(f"{alias}.{column}")


def _build_profile_query(
    vehicles: str = "entities",
    clients: str = _PARTNER_CLIENTS,
    calibrations: str = "fuel_calibration_detail",
    devices: str = "device_details",
    equals: str = "IS NOT DISTINCT FROM",
) -> str:
    return f"""
        SELECT {", ".join(f'{_DERIVED.get(name) or _build_passthrough_expr(name)} AS "{name}"' for name in PROFILE_COLUMNS)}
        FROM (
            SELECT *, {sql.canonical_maker("cleaned")} AS maker
            FROM (SELECT *, {sql.cleaned("maker_description")} AS cleaned FROM {vehicles})
        ) e
        JOIN {clients} c ON e.client_login_id {equals} c.login_id
        LEFT JOIN staff_users zonal ON c.zonal_manager = zonal.id
        LEFT JOIN staff_users account ON c.key_account_manager = account.id
        LEFT JOIN sim_details s ON e.sim_id = s.id
        LEFT JOIN service_providers p ON s.service_provider_id = p.id
        LEFT JOIN {calibrations} f ON e.entity_id = f.vehicle_id
        LEFT JOIN {devices} d ON e.device_unique_id_fk {equals} d.unique_device_id
        LEFT JOIN device_models m ON d.device_model_id = m.id
        LEFT JOIN {CURRENT_SETTINGS} t ON e.device_unique_id_fk {equals} t.uniqueid
    """


PARTNER_PROFILE = _build_profile_query()

STORED_PROFILE = f"""
    SELECT entity_id, updated_at_entity, status, maker_description, client_name_client, service_provider_name,
           zonal_manager_client, key_account_manager_client, calibration_file_encoded, overall_threshold, model_name,
           is_bowser_vehicle, created_at
    FROM ({PARTNER_PROFILE})
"""


def _build_local_time_exprs(*columns: str) -> str:
    return ", ".join(f"{to_ist(column)} AS {column}" for column in columns)


PROFILE_IN_LOCAL_TIME = f"""
    SELECT entity_id,
           {_build_local_time_exprs("created_at_entity", "updated_at_entity", "activated_at", "deactivated_at", "invoice_date")},
           client_name_client, {_build_local_time_exprs("created_at_client", "updated_at_client")}, overall_threshold,
           {_build_local_time_exprs("created_at", "updated_at")}, {NULL_COUNT} AS null_count
    FROM ({PARTNER_PROFILE})
"""

_UNIQUE_PROFILE = _build_profile_query(
    clients=f"(FROM {_PARTNER_CLIENTS} QUALIFY id = max(id) OVER (PARTITION BY login_id))",
    calibrations=f"""(FROM fuel_calibration_detail QUALIFY row_number() OVER (
        PARTITION BY vehicle_id ORDER BY {sql.valid_epoch("updated_at")} DESC NULLS LAST, id DESC) = 1)""",
    devices="""(FROM device_details QUALIFY row_number() OVER (
        PARTITION BY unique_device_id ORDER BY device_model_id DESC NULLS LAST) = 1)""",
    equals="=",
)

ONE_ROW_PER_VEHICLE = f"""
    SELECT entity_id, client_login_id, device_unique_id_fk, manufacturing_year, client_name_client, created_at_client,
           service_provider_name, zonal_manager_client, max_tank_capacity, calibration_filename, overall_threshold,
           model_name, {NULL_COUNT} AS null_count
    FROM ({_UNIQUE_PROFILE})
"""

PROFILE_TOTALS_BY_PARTNER = f"""
    SELECT partner_login_id, count(*) AS profile_rows, count(DISTINCT entity_id) AS vehicles,
           sum(calibration_file_encoded)::BIGINT AS spreadsheet_rows, count(DISTINCT maker_description) AS makers,
           avg(overall_threshold) AS mean_threshold,
           max(created_at) + INTERVAL (CASE partner_login_id WHEN 7001 THEN 12 ELSE 0 END) HOUR AS loaded_at
    FROM ({_build_profile_query(clients="client_details")})
    GROUP BY partner_login_id
"""

UPSERTED_PROFILE = f"""
    SELECT entity_id, updated_at_entity, status, client_login_id, device_unique_id_fk, maker_description,
           service_provider_name, max_tank_capacity, overall_threshold, model_name, written AS created_at,
           written AS updated_at, null_count
    FROM (
        SELECT *, {NULL_COUNT} AS null_count,
               if(entity_id IN (SELECT entity_id FROM entity_changes), TIMESTAMP '2026-08-01', created_at) AS written
        FROM ({_build_profile_query(sql.MERGED_VEHICLES)})
    )
"""

PROFILE_OF_MERGED_VEHICLES = f"""
    SELECT entity_id, updated_at_entity, status, client_login_id, device_unique_id_fk, maker_description,
           client_name_client, service_provider_name, zonal_manager_client, max_tank_capacity, overall_threshold,
           model_name, {NULL_COUNT} AS null_count
    FROM ({_build_profile_query(sql.MERGED_VEHICLES)})
"""

PREFLIGHT_RESULTS = f"""
    WITH sizes(subject, n) AS (
        SELECT 'entities', count(*) FROM entities
        UNION ALL SELECT 'client_details', count(*) FROM {_PARTNER_CLIENTS}
        UNION ALL SELECT 'sim_details', count(*) FROM sim_details
        UNION ALL SELECT 'service_providers', count(*) FROM service_providers
        UNION ALL SELECT 'device_details', count(*) FROM device_details
        UNION ALL SELECT 'device_models', count(*) FROM device_models
        UNION ALL SELECT 'fuel_calibration_detail', count(*) FROM fuel_calibration_detail
    ), own AS (
        FROM entities SEMI JOIN {_PARTNER_CLIENTS} ON client_login_id IS NOT DISTINCT FROM login_id
    ), versions AS (
        SELECT outcome, row_number() OVER (PARTITION BY uniqueid ORDER BY {sql.SETTINGS_ORDER}) = 1 AS wins
        FROM {sql.PARSED_SETTINGS}
    ), findings(check_name, subject, checked_rows, bad_rows) AS (
        SELECT 'not_empty', subject, n, 0 FROM sizes
        UNION ALL SELECT 'whole_number', 'manufacturing_year', count(*),
                         count(*) FILTER ({sql.is_invalid_integer("manufacturing_year")}) FROM own
        UNION ALL SELECT 'whole_number', 'no_of_wheels', count(*),
                         count(*) FILTER ({sql.is_invalid_integer("no_of_wheels")}) FROM own
        UNION ALL SELECT 'readable_threshold', 'newest', count(*),
                         count(*) FILTER (outcome = 'unreadable') FROM versions WHERE wins
        UNION ALL SELECT 'readable_threshold', 'superseded', count(*),
                         count(*) FILTER (outcome = 'unreadable') FROM versions WHERE NOT wins
    )
    SELECT *, if(check_name = 'not_empty', checked_rows = 0, bad_rows > 0 AND subject <> 'superseded') AS blocks_run
    FROM findings
"""

NEW_CHECKPOINT = f"""
    SELECT 'profile_cdc' AS job_name, 'entities' AS table_name, mark AS last_sync_ts, {RUN_TIME} AS updated_at
    FROM (SELECT max({epoch_to_timestamp("updated_at")}) AS mark FROM entities)
    WHERE mark IS NOT NULL
"""

APPENDED_CHECKPOINT_LOG = f"""
    {NEW_CHECKPOINT}
    UNION ALL SELECT job_name, table_name, {to_utc("last_sync_ts")}, {to_utc("updated_at")} FROM etl_checkpoints
"""

PARTNER_ROSTER = f"""
    SELECT entity_id, c.id AS client_id, client_login_id, vehicle_number, e.status, c.status AS status_client,
           e.client_name, c.client_name AS client_name_client, e.video_telematics_type,
           c.video_telematics_type AS video_telematics_type_client, e.created_at, c.created_at AS created_at_client,
           c.zone
    FROM entities e JOIN {_PARTNER_CLIENTS} c ON client_login_id IS NOT DISTINCT FROM login_id
"""

CLIENT_MANAGERS = f"""
    SELECT c.id AS client_id, login_id, partner_login_id, {scrubbed("zonal.username")} AS zonal_manager_client,
           {scrubbed("account.username")} AS key_account_manager_client
    FROM client_details c
    LEFT JOIN staff_users zonal ON zonal_manager = zonal.id
    LEFT JOIN staff_users account ON key_account_manager = account.id
"""

VEHICLE_NETWORKS = f"""
    SELECT entity_id, sim_id, s.id IS NOT NULL AS sim_found, service_provider_id,
           {scrubbed("p.name")} AS service_provider_name
    FROM entities
    LEFT JOIN sim_details s ON sim_id = s.id
    LEFT JOIN service_providers p ON service_provider_id = p.id
"""

VEHICLE_CALIBRATIONS = f"""
    SELECT entity_id, f.id AS fuel_calibration_id, {scrubbed("f.fuel_sensor_type")} AS fuel_sensor_type,
           {not_nan("f.min_tank_capacity")} AS min_tank_capacity, {not_nan("f.max_tank_capacity")} AS max_tank_capacity,
           has_secondary_tank, {scrubbed("f.calibration_filename")} AS calibration_filename,
           {sql.is_spreadsheet("f.calibration_filename")} AS calibration_file_encoded
    FROM entities LEFT JOIN fuel_calibration_detail f ON entity_id = vehicle_id
"""

VEHICLE_DEVICES = f"""
    SELECT entity_id, device_unique_id_fk, d.listed IS NOT NULL AS device_found, device_model_id,
           {scrubbed("m.model_name")} AS model_name, {scrubbed("m.devicetype")} AS devicetype
    FROM entities
    LEFT JOIN (SELECT *, 1 AS listed FROM device_details) d ON device_unique_id_fk IS NOT DISTINCT FROM unique_device_id
    LEFT JOIN device_models m ON device_model_id = m.id
"""

VEHICLE_THRESHOLDS = f"""
    SELECT entity_id, device_unique_id_fk, coalesce(threshold, 12) AS overall_threshold, threshold IS NULL AS is_default
    FROM entities LEFT JOIN {CURRENT_SETTINGS} ON device_unique_id_fk IS NOT DISTINCT FROM uniqueid
"""

VEHICLE_LABELS = f"""
    SELECT entity_id, device_unique_id_fk, {sql.status_label("status")} AS status,
           {sql.is_bowser("device_unique_id_fk")} AS is_bowser_vehicle
    FROM entities
"""

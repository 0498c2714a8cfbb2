"""DuckDB reference queries for the individual refresh steps."""

from fleetloom.plans import sql
from fleetloom.plans.extraction.sql import STAGED_KEY_AUDIT
from fleetloom.plans.profiles.sql import (
    NEW_CHECKPOINT,
    PARTNER_PROFILE,
    VEHICLE_DEVICES,
    VEHICLE_NETWORKS,
)
from fleetloom.plans.sql import CURRENT_SETTINGS, RUN_TIME, epoch_to_timestamp, to_utc
from fleetloom.sources.schemas import SCHEMAS

SCANNED_CALIBRATIONS = """
    SELECT * EXCLUDE (id, client_login_id, polynomial_equation, created_at, updated_at, status, tanks)
    FROM fuel_calibration_detail
"""

USERS = "SELECT id, username FROM staff_users"

LOADED_SOURCE_ROW_COUNTS = f"SELECT table_name, row_count FROM ({STAGED_KEY_AUDIT})"

EXTRACT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SCHEMAS
)

DEVICES = "SELECT * FROM device_details"

VEHICLE_HIGH_WATER_MARK = (
    f"SELECT max({epoch_to_timestamp('updated_at')}) AS last_sync_ts FROM entities"
)

REFRESH_ROW_COUNTS = f"""
    {LOADED_SOURCE_ROW_COUNTS}
    UNION ALL SELECT 'profile', count(*) FROM ({PARTNER_PROFILE})
    UNION ALL SELECT 'checkpoints', count(*) FROM ({NEW_CHECKPOINT})
"""

PARTNER_CLIENTS = """
    SELECT id, login_id, client_name, partner_login_id, status FROM client_details WHERE partner_login_id = 7001
"""

CLIENTS_WITH_RENAMED_COLUMNS = """
    SELECT id AS client_id, client_name AS client_name_client, created_at AS created_at_client,
           updated_at AS updated_at_client, zonal_manager AS zonal_manager_client,
           key_account_manager AS key_account_manager_client
    FROM client_details
"""

CLIENTS_WITHOUT_CONTACTS = (
    "SELECT * EXCLUDE (email, contact_number, pan_number, address) FROM client_details"
)

REQUIRED_VEHICLE_COLUMNS = """
    SELECT * EXCLUDE (
        chassis_number, sim_id2, is_fuel_sensor, unladen_weight, fuel_tank_capacity, odometer_distance, client_name,
        zonal_manager, key_account_manager, state_code, insurance_upto, fitment_upto, pucc_upto, permit_valid_upto,
        sitedetails
    )
    FROM entities
"""

LATEST_SETTINGS = (
    f"SELECT uniqueid, algo_params, created_at, updated_at FROM {CURRENT_SETTINGS}"
)

CALIBRATIONS_WITH_CLIENTS = """
    SELECT f.id, client_login_id, f.status, c.id AS id_client, login_id, c.status AS status_client
    FROM fuel_calibration_detail f LEFT JOIN client_details c ON client_login_id IS NOT DISTINCT FROM login_id
"""

VEHICLES_WITH_CLIENTS = """
    SELECT entity_id, client_login_id, id AS client_id, partner_login_id
    FROM entities JOIN client_details ON client_login_id IS NOT DISTINCT FROM login_id
"""

ZONAL_MANAGER_NAMES = """
    SELECT c.id, username AS zonal_manager FROM client_details c LEFT JOIN staff_users u ON c.zonal_manager = u.id
"""

ACCOUNT_MANAGER_NAMES = """
    SELECT c.id, username AS key_account_manager
    FROM client_details c LEFT JOIN staff_users u ON c.key_account_manager = u.id
"""

VEHICLES_WITH_SIMS = (
    f"SELECT * EXCLUDE (service_provider_name) FROM ({VEHICLE_NETWORKS})"
)

SIMS_WITH_PROVIDERS = """
    SELECT s.id, service_provider_id, name AS service_provider_name
    FROM sim_details s LEFT JOIN service_providers p ON service_provider_id = p.id
"""

VEHICLES_WITH_CALIBRATIONS = f"""
    SELECT entity_id, e.status, id AS fuel_calibration_id, f.status AS status_fuel, calibration_filename,
           {sql.is_spreadsheet("calibration_filename")} AS calibration_file_encoded
    FROM entities e LEFT JOIN fuel_calibration_detail f ON entity_id = vehicle_id
"""

DEVICES_WITH_MODELS = """
    SELECT unique_device_id, device_model_id, model_name, devicetype
    FROM device_details LEFT JOIN device_models ON device_model_id = id
"""

VEHICLES_WITH_DEVICES = (
    f"SELECT * EXCLUDE (model_name, devicetype) FROM ({VEHICLE_DEVICES})"
)

VEHICLES_WITH_THRESHOLDS = f"""
    SELECT entity_id, device_unique_id_fk, coalesce(threshold, 12) AS overall_threshold
    FROM entities LEFT JOIN {CURRENT_SETTINGS} ON device_unique_id_fk IS NOT DISTINCT FROM uniqueid
"""

BOWSER_FLAGS = f"""
    SELECT entity_id, device_unique_id_fk, {sql.is_bowser("device_unique_id_fk")} AS is_bowser_vehicle FROM entities
"""

SPREADSHEET_FLAGS = f"""
    SELECT id, calibration_filename, {sql.is_spreadsheet("calibration_filename")} AS calibration_file_encoded
    FROM fuel_calibration_detail
"""

STATUS_LABELS = (
    f"SELECT entity_id, status, {sql.status_label('status')} AS label FROM entities"
)

MATCHED_MAKERS = f"""
    SELECT entity_id, maker_description,
           nullif(list_aggregate({sql.tokens("maker_description")}, 'string_agg', ' '), '') AS normalized,
           cleaned, maker
    FROM {sql.VEHICLES_WITH_MAKERS}
"""

MAKERS_WITHOUT_NOISE = f"SELECT * EXCLUDE (maker) FROM ({MATCHED_MAKERS})"

NORMALIZED_MAKERS = f"SELECT * EXCLUDE (cleaned, maker) FROM ({MATCHED_MAKERS})"

CANONICAL_MAKERS_AND_MAKES = f"""
    SELECT entity_id, maker AS maker_description, {sql.canonical_maker("make")} AS vehicle_make
    FROM (SELECT *, {sql.cleaned("vehicle_make")} AS make FROM {sql.VEHICLES_WITH_MAKERS})
"""

_MEASURE_COLUMNS = (
    "gross_vehicle_weight",
    "adblue_capacity",
    "eon_voltage",
    "eoff_voltage",
)

MEASURES_WITHOUT_NAN = f"""
    SELECT entity_id, {", ".join(f"{sql.not_nan(name)} AS {name}" for name in _MEASURE_COLUMNS)} FROM entities
"""

_CLIENT_STRING_COLUMNS = (
    "client_name",
    "pincode",
    "video_telematics_type",
    "zone",
    "service_type",
    "channel_partner_type",
)

CLIENTS_WITHOUT_NULL_TOKENS = f"""
    SELECT * REPLACE ({", ".join(f"{sql.scrubbed(name)} AS {name}" for name in _CLIENT_STRING_COLUMNS)})
    FROM ({CLIENTS_WITHOUT_CONTACTS})
"""

DEVICE_THRESHOLDS = (
    f"SELECT uniqueid, threshold AS overall_threshold FROM {CURRENT_SETTINGS}"
)

DEVICE_THRESHOLDS_OR_DEFAULT = f"SELECT uniqueid, coalesce(threshold, 12) AS overall_threshold FROM {CURRENT_SETTINGS}"

VEHICLE_TIMESTAMPS = f"""
    SELECT entity_id, {epoch_to_timestamp("created_at")} AS created_at, {epoch_to_timestamp("updated_at")} AS updated_at FROM entities
"""

LENIENT_REGISTRATION_TIMES = rf"""
    SELECT entity_id, registration_date,
           CASE WHEN registration_date LIKE '%/%' THEN NULL
                WHEN regexp_matches(registration_date, ':\d\d[-+Z]')
                THEN {to_utc("try_cast(registration_date AS TIMESTAMPTZ)")}
                ELSE try_cast(trim(registration_date) AS TIMESTAMP) END AS registered_at
    FROM entities
"""

LOCAL_SETTINGS_TIMES = f"""
    SELECT uniqueid, {to_utc("s.updated_at")} AS updated_at, {sql.to_ist(to_utc("s.updated_at"))} AS updated_at_local
    FROM vehicle_algo_details s
"""

VEHICLES_WITH_AUDIT_TIMESTAMPS = f"SELECT entity_id, {RUN_TIME} AS created_at, {RUN_TIME} AS updated_at FROM entities"

VEHICLE_INTEGER_VALUES = f"""
    SELECT entity_id, ({sql.not_nan("manufacturing_year")})::BIGINT AS manufacturing_year,
           ({sql.not_nan("no_of_wheels")})::BIGINT AS no_of_wheels
    FROM entities
"""

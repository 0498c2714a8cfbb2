"""DuckDB reference queries for the audits with exact results."""

from pyspark.sql.types import StructField

from fleetloom.plans.profiles.layout import SOURCE_NAMES
from fleetloom.plans.sql import (
    SERVICE_PERIODS,
    nonzero_epoch,
    epoch_to_timestamp,
    is_null_like,
)
from fleetloom.sources.schemas import DOUBLE, SCHEMAS, TEXT


def _column_stats_sql(table: str, field: StructField) -> str:
    column = f'"{field.name}"'
    null_like = {TEXT: is_null_like(column), DOUBLE: f"isnan({column})"}.get(
        field.dataType, "false"
    )
    return f"""
        SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(*) FILTER ({null_like}) AS null_like_count,
               count(DISTINCT {column}) FILTER (NOT {null_like}) AS distinct_count,
               {f"max(length({column}))" if field.dataType == TEXT else "NULL"}::INT AS max_length
        FROM {table}
    """


COLUMN_PROFILE = " UNION ALL ".join(
    _column_stats_sql(name, field) for name in SOURCE_NAMES for field in SCHEMAS[name]
)

FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, count(*) AS child_rows,
           count(*) - count(link) AS null_rows, count(link) FILTER (parents = 0) AS orphan_rows,
           count(DISTINCT link) FILTER (parents = 0) AS orphan_keys, count(*) FILTER (parents > 1) AS ambiguous_rows
    FROM (SELECT c.{column} AS link, (SELECT count(*) FROM {parent} p WHERE p.{key} = c.{column}) AS parents
          FROM {child} c)
    """
    for child, column, parent, key in (
        ("entities", "client_login_id", "client_details", "login_id"),
        ("entities", "sim_id", "sim_details", "id"),
        ("entities", "device_unique_id_fk", "device_details", "unique_device_id"),
        ("client_details", "zonal_manager", "staff_users", "id"),
        ("client_details", "key_account_manager", "staff_users", "id"),
        ("sim_details", "service_provider_id", "service_providers", "id"),
        ("device_details", "device_model_id", "device_models", "id"),
        ("fuel_calibration_detail", "vehicle_id", "entities", "entity_id"),
        ("vehicle_algo_details", "uniqueid", "device_details", "unique_device_id"),
    )
)

PROFILE_FANOUT = """
    SELECT entity_id, client_rows, calibration_rows, device_rows,
           client_rows * greatest(calibration_rows, 1) * greatest(device_rows, 1) AS profile_rows,
           (client_login_id IS NULL AND client_rows > 0) OR (device_unique_id_fk IS NULL AND device_rows > 0)
               AS null_matched
    FROM (
        SELECT *,
            (SELECT count(*) FROM client_details WHERE login_id IS NOT DISTINCT FROM e.client_login_id) AS client_rows,
            (SELECT count(*) FROM fuel_calibration_detail WHERE vehicle_id = e.entity_id) AS calibration_rows,
            (SELECT count(*) FROM device_details WHERE unique_device_id IS NOT DISTINCT FROM e.device_unique_id_fk)
                AS device_rows
        FROM entities e
    )
    WHERE profile_rows <> 1 OR null_matched
"""

OWNERSHIP_MISMATCHES = """
    SELECT *, count(*) AS asset_rows
    FROM (
        SELECT entity_id, 'sim' AS asset, owner_login_id AS booked_to, client_login_id
        FROM entities JOIN sim_details ON sim_id = id
        UNION ALL SELECT entity_id, 'device', owner_login_id, client_login_id
        FROM entities JOIN device_details ON device_unique_id_fk = unique_device_id
        UNION ALL SELECT entity_id, 'calibration', f.client_login_id, e.client_login_id
        FROM entities e JOIN fuel_calibration_detail f ON entity_id = vehicle_id
    )
    WHERE booked_to <> client_login_id GROUP BY ALL
"""

LIFECYCLE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT entity_id, '{violation}' AS violation, client_login_id FROM entities WHERE {condition}"
    for violation, condition in (
        (
            "updated_before_created",
            f"{nonzero_epoch('updated_at')} < {nonzero_epoch('created_at')}",
        ),
        (
            "activated_before_created",
            f"{nonzero_epoch('activated_at')} < {nonzero_epoch('created_at')}",
        ),
        (
            "deactivated_before_activated",
            f"{nonzero_epoch('deactivated_at')} < {nonzero_epoch('activated_at')}",
        ),
        (
            "active_without_start",
            f"status = 1 AND {nonzero_epoch('activated_at')} IS NULL",
        ),
        (
            "inactive_without_end",
            f"status = 0 AND {nonzero_epoch('deactivated_at')} IS NULL",
        ),
    )
)

DEVICE_OVERLAPS = f"""
    WITH held AS (
        SELECT device_unique_id_fk, came, went FROM {SERVICE_PERIODS}
        WHERE NOT {is_null_like("device_unique_id_fk")} AND went IS DISTINCT FROM came
    ), starts AS (
        SELECT *, (SELECT count(*) FROM held other WHERE other.device_unique_id_fk = own.device_unique_id_fk
                   AND other.came <= own.came AND coalesce(other.went > own.came, true)) AS holders
        FROM held own
    )
    SELECT device_unique_id_fk, count(*) AS vehicles, max(holders) AS peak_vehicles,
           min({epoch_to_timestamp("came")}) FILTER (holders > 1) AS first_overlap_at
    FROM starts GROUP BY device_unique_id_fk HAVING max(holders) > 1
"""

REFRESH_STALENESS = f"""
    WITH runs AS (
        SELECT run, lag(run) OVER (ORDER BY run) AS last_run
        FROM (SELECT DISTINCT epoch_us(updated_at) AS run FROM etl_checkpoints WHERE job_name = 'profile_cdc')
    )
    SELECT make_timestamp(run) AS run_at,
           greatest(coalesce(run // 43200000000 - last_run // 43200000000 - 1, 0), 0) AS missed_slots,
           count(edit) AS vehicles, max(run - edit) // 1000000 AS max_wait_seconds
    FROM runs LEFT JOIN (SELECT {nonzero_epoch("updated_at")} * 1000000 AS edit FROM entities)
    ON edit <= run AND edit > coalesce(last_run, 0)
    GROUP BY run, last_run
"""

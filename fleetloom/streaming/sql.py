"""DuckDB reference SQL for the expected results of the streaming queries once their feeds are fully processed."""

from fleetloom.plans.sql import (
    CURRENT_SETTINGS,
    DISTINCT_CHANGES,
    MERGED_VEHICLES,
    NULL_COUNT,
    PARSED_SETTINGS,
    nonzero_epoch,
    epoch_to_timestamp,
    to_utc,
)

INGESTED_CHANGES = f"""
    SELECT change_id, op, {to_utc("extracted_at")} AS extracted_at, entity_id, updated_at, status, client_login_id,
           device_unique_id_fk, sim_id, odometer_distance, maker_description, sitedetails, {NULL_COUNT} AS null_count
    FROM {DISTINCT_CHANGES}
"""

STATUS_TRANSITIONS = """
    SELECT change_id, entity_id, client_login_id, lag(status) OVER log AS from_status, status AS to_status
    FROM (
        SELECT change_id, entity_id, client_login_id, status FROM entity_changes WHERE op <> 'delete'
        UNION SELECT NULL, entity_id, client_login_id, status FROM entities
    )
    WINDOW log AS (PARTITION BY entity_id ORDER BY change_id NULLS FIRST)
    QUALIFY row_number() OVER log > 1 AND from_status IS DISTINCT FROM status
"""

CLIENT_VEHICLE_COUNTS = f"""
    SELECT client_login_id, count(*) AS vehicles, count(*) FILTER (status = 1) AS activated
    FROM {MERGED_VEHICLES} GROUP BY client_login_id
"""

FINAL_THRESHOLDS = f"""
    SELECT uniqueid, updated_at, coalesce(threshold, 12) AS overall_threshold, threshold IS NULL AS is_default,
           (SELECT count(*) FROM vehicle_algo_details WHERE uniqueid IS NOT DISTINCT FROM winner.uniqueid) AS versions
    FROM {CURRENT_SETTINGS} winner
"""

WRITES_PER_WINDOW = f"""
    SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS versions,
           count(*) - count(uniqueid) AS without_device, count(*) - count(threshold) AS without_threshold,
           avg(threshold) AS mean_threshold
    FROM (
        SELECT *, time_bucket(INTERVAL 12 HOUR, updated_at) - to_hours(unnest([0, 12])) AS window_start
        FROM {PARSED_SETTINGS} WHERE updated_at IS NOT NULL
    )
    GROUP BY window_start
"""

TUNING_SESSIONS = f"""
    WITH edits AS (
        SELECT uniqueid, {to_utc("updated_at")} AS edited,
               edited > lag(edited) OVER (PARTITION BY uniqueid ORDER BY updated_at) + INTERVAL 30 MINUTE AS starts
        FROM vehicle_algo_details WHERE uniqueid IS NOT NULL AND updated_at IS NOT NULL
    )
    SELECT uniqueid, min(edited) AS first_edit_at, max(edited) AS last_edit_at, count(*) AS edits
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY uniqueid ORDER BY edited) AS session_no FROM edits)
    GROUP BY uniqueid, session_no
"""

EDITS_WITH_SETTINGS = f"""
    SELECT change_id, entity_id, device_unique_id_fk, changed_at, count(written) AS matches,
           min(written) AS first_settings_at
    FROM (
        SELECT *, {epoch_to_timestamp("updated_at")} AS changed_at FROM {DISTINCT_CHANGES}
        WHERE op <> 'delete' AND status = 1 AND device_unique_id_fk IS NOT NULL AND {nonzero_epoch("updated_at")} IS NOT NULL
    )
    LEFT JOIN (SELECT uniqueid, {to_utc("updated_at")} AS written FROM vehicle_algo_details)
    ON uniqueid = device_unique_id_fk AND written BETWEEN changed_at AND changed_at + INTERVAL 24 HOUR
    GROUP BY ALL
"""

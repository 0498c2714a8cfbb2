"""DuckDB reference SQL for the exact (non-approximate) settings queries."""

from fleetloom.plans.sql import (
    CURRENT_SETTINGS,
    DISTINCT_CHANGES,
    PARSED_SETTINGS,
    SETTINGS_ORDER,
    epoch_to_timestamp,
)

CURRENT_THRESHOLDS = f"SELECT uniqueid, updated_at, created_at, threshold AS overall_threshold FROM {CURRENT_SETTINGS}"

TYPED_SETTINGS = f"""
    SELECT uniqueid, created_at, updated_at, threshold AS overall_threshold, outcome FROM {PARSED_SETTINGS}
"""

JSON_KEY_SUMMARY = f"""
    WITH members AS (
        SELECT version, uniqueid, updated_at, unnest(json_keys(object)) AS json_key,
               unnest(json_type(object, '$.*')) AS kind, generate_subscripts(json_keys(object), 1) AS place
        FROM (SELECT *, row_number() OVER () AS version FROM {PARSED_SETTINGS})
    )
    SELECT json_key,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS value_type,
           count(*) AS versions, count(DISTINCT uniqueid) AS devices,
           min(updated_at) AS first_seen, max(updated_at) AS last_seen
    FROM (FROM members QUALIFY place = max(place) OVER (PARTITION BY version, json_key))
    GROUP BY ALL
"""

THRESHOLD_PERIODS = f"""
    WITH counted AS (
        SELECT uniqueid, updated_at, coalesce(threshold, 12) AS level FROM {PARSED_SETTINGS}
        WHERE uniqueid IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY uniqueid, updated_at ORDER BY {SETTINGS_ORDER}) = 1
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY uniqueid ORDER BY updated_at)
                - row_number() OVER (PARTITION BY uniqueid, level ORDER BY updated_at) AS run
        FROM counted
    )
    SELECT uniqueid, min(updated_at) AS valid_from,
           lead(min(updated_at)) OVER (PARTITION BY uniqueid ORDER BY min(updated_at)) AS valid_to,
           level AS overall_threshold, count(*) AS versions
    FROM runs GROUP BY uniqueid, level, run
"""

THRESHOLDS_AS_OF_CHANGES = f"""
    SELECT change_id, entity_id, changed_at, updated_at AS settings_at, coalesce(threshold, 12) AS overall_threshold
    FROM (
        SELECT change_id, entity_id, device_unique_id_fk, {epoch_to_timestamp("updated_at")} AS changed_at FROM {DISTINCT_CHANGES}
    )
    LEFT JOIN {PARSED_SETTINGS} ON uniqueid = device_unique_id_fk AND updated_at <= changed_at
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY {SETTINGS_ORDER}) = 1
"""

COMPACTION_COUNTS = f"""
    SELECT uniqueid, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (kept IS NOT TRUE) AS archived_rows,
           sum(copies - 1)::BIGINT AS dropped_repeats
    FROM (
        SELECT *, updated_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
                  OR row_number() OVER (PARTITION BY uniqueid ORDER BY {SETTINGS_ORDER}) = 1 AS kept
        FROM (SELECT *, count(*) AS copies FROM vehicle_algo_details GROUP BY ALL)
    )
    GROUP BY uniqueid
"""

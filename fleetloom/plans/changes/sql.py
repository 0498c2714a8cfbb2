"""DuckDB reference SQL for the change feed queries."""

from fleetloom.plans.sql import (
    MERGED_VEHICLES,
    NULL_COUNT,
    STATUS_COUNTS,
    epoch_to_timestamp,
    to_utc,
)
from fleetloom.sources.schemas import ENTITIES

VEHICLES_AFTER_MERGE = f"""
    SELECT entity_id, vehicle_number, updated_at, activated_at, deactivated_at, status, client_login_id,
           device_unique_id_fk, sim_id, odometer_distance, maker_description, sitedetails, {NULL_COUNT} AS null_count
    FROM {MERGED_VEHICLES}
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(was.{name} IS DISTINCT FROM became.{name}, '{name}', NULL)"
    for name in sorted(ENTITIES.names)
    if name != "updated_at"
)

SNAPSHOT_DIFFERENCES = f"""
    FROM (
        SELECT coalesce(was.entity_id, became.entity_id) AS entity_id,
               CASE WHEN was.entity_id IS NULL THEN 'added' WHEN became.entity_id IS NULL THEN 'removed'
                    ELSE 'changed' END AS kind,
               CASE WHEN kind = 'changed' THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns
        FROM entities was FULL JOIN {MERGED_VEHICLES} became ON was.entity_id = became.entity_id
    )
    WHERE changed_columns IS DISTINCT FROM ''
"""

_TRACKED_COLUMNS = "client_login_id, device_unique_id_fk, sim_id, status"

ASSIGNMENT_VERSIONS = f"""
    WITH events AS (
        SELECT entity_id, NULL::BIGINT AS change_id, false AS deletes, {_TRACKED_COLUMNS} FROM entities
        UNION SELECT entity_id, change_id, op = 'delete', {_TRACKED_COLUMNS} FROM entity_changes
    ), turns AS (
        FROM events WINDOW log AS (PARTITION BY entity_id ORDER BY change_id NULLS FIRST)
        QUALIFY deletes OR lag(deletes, 1, true) OVER log
             OR struct_pack({_TRACKED_COLUMNS}) IS DISTINCT FROM lag(struct_pack({_TRACKED_COLUMNS})) OVER log
    )
    SELECT entity_id, (count(*) FILTER (NOT deletes) OVER log)::INT AS version_no, {_TRACKED_COLUMNS},
           change_id AS from_change_id, lead(change_id) OVER log AS to_change_id, to_change_id IS NULL AS is_current
    FROM turns WINDOW log AS (PARTITION BY entity_id ORDER BY change_id NULLS FIRST)
    QUALIFY NOT deletes
"""

DELIVERY_AUDIT = f"""
    SELECT {to_utc("extracted_at")} AS extracted_at, count(*) AS delivered_rows, count(DISTINCT change_id) AS changes,
           max(mark) AS mark_before, count(DISTINCT change_id) FILTER (edited < mark) AS behind_mark,
           count(DISTINCT change_id) FILTER (edited IS NULL) AS undated,
           count(DISTINCT change_id) FILTER (overtaken) AS out_of_order
    FROM (
        SELECT extracted_at, change_id, {epoch_to_timestamp("updated_at")} AS edited,
               (SELECT max({epoch_to_timestamp("o.updated_at")}) FROM entity_changes o
                WHERE o.extracted_at < c.extracted_at) AS mark,
               EXISTS (FROM entity_changes o WHERE o.entity_id = c.entity_id AND o.change_id > c.change_id
                       AND o.extracted_at < c.extracted_at) AS overtaken
        FROM entity_changes c
    )
    GROUP BY 1
"""

STATUS_COUNTS_BY_RUN = f"""
    WITH runs AS (
        SELECT DISTINCT extracted_at AS run FROM entity_changes
    ), states AS (
        SELECT entity_id, change_id, op, extracted_at, status FROM entity_changes
        UNION ALL SELECT entity_id, NULL, 'extract', TIMESTAMPTZ '-infinity', status FROM entities
    ), counts AS (
        SELECT run, count(*) AS vehicles, {STATUS_COUNTS}
        FROM (
            FROM runs JOIN states ON extracted_at <= run
            QUALIFY row_number() OVER (PARTITION BY run, entity_id ORDER BY change_id DESC NULLS LAST) = 1
        )
        WHERE op <> 'delete' GROUP BY run
    )
    SELECT {to_utc("run")} AS run_at, coalesce(COLUMNS(counts.* EXCLUDE (run)), 0) FROM runs LEFT JOIN counts USING (run)
"""

"""DuckDB reference SQL for the duplicate detection queries."""

from fleetloom.plans.sql import cleaned, is_null_like, scrubbed, valid_epoch


def _normalize_identifier(expr: str) -> str:
    return f"upper(regexp_replace({expr}, '[^A-Za-z0-9]', '', 'g'))"


_ORDER_BY_LATEST = (
    f"ORDER BY {valid_epoch('updated_at')} DESC NULLS LAST, entity_id DESC"
)

PLATE_GOLDEN_RECORDS = f"""
    SELECT {_normalize_identifier("vehicle_number")} AS plate, count(*) AS records,
           any_value(entity_id {_ORDER_BY_LATEST}) AS survivor_id,
           any_value({scrubbed("engine_number")} {_ORDER_BY_LATEST}) AS engine_number,
           any_value({scrubbed("chassis_number")} {_ORDER_BY_LATEST}) AS chassis_number,
           any_value(client_login_id {_ORDER_BY_LATEST}) AS client_login_id,
           count(DISTINCT client_login_id) AS client_count
    FROM entities WHERE length(plate) >= 6 GROUP BY plate HAVING count(*) > 1
"""

IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE marks AS (
        SELECT entity_id, kind, {_normalize_identifier("typed")} AS mark
        FROM entities UNPIVOT (typed FOR kind IN (vehicle_number, engine_number, chassis_number))
        WHERE length(mark) >= 6
    ), links AS (
        SELECT a.entity_id AS one, b.entity_id AS other FROM marks a JOIN marks b USING (kind, mark)
    ), reach(entity_id, reached) AS (
        SELECT entity_id, entity_id FROM entities UNION SELECT entity_id, other FROM reach JOIN links ON reached = one
    )
    SELECT entity_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY entity_id
"""

SIMILAR_CLIENTS = f"""
    WITH named AS (
        SELECT id, login_id, pincode, {cleaned("client_name")} AS name FROM client_details
        WHERE length(name) >= 6 AND NOT {is_null_like("pincode")}
    )
    SELECT a.id AS client_id_a, b.id AS client_id_b, pincode, levenshtein(a.name, b.name)::INT AS distance,
           coalesce(a.login_id = b.login_id, false) AS same_login
    FROM named a JOIN named b USING (pincode) WHERE a.id < b.id AND distance <= 2
"""

"""DuckDB reference queries for the calibration jobs."""

from fleetloom.plans.sql import is_null_like, scrubbed

TANKS = """
    WITH lists AS (
        SELECT id, vehicle_id, json_extract(CASE WHEN json_valid(tanks) THEN tanks END, '$[*]') AS tanks
        FROM fuel_calibration_detail
    ), tanks AS (
        SELECT id, vehicle_id, unnest(tanks) AS tank, generate_subscripts(tanks, 1) AS place
        FROM lists WHERE list_bool_and(list_transform(tanks, lambda element: json_type(element) = 'OBJECT'))
    )
    SELECT id AS fuel_calibration_id, place::INT AS tank_no, vehicle_id, tank ->> 'name' AS tank_name,
           tank ->> 'sensor' AS sensor, try_cast(tank ->> 'capacity' AS DOUBLE) AS capacity,
           capacity / nullif(sum(capacity) OVER (PARTITION BY id), 0) AS capacity_share
    FROM tanks
"""

_TERM = r"\d+(\.\d+)?([eE][-+]?\d+)?(\*x(\^\d)?)?"

CURVE_VALIDATION_RESULTS = f"""
    SELECT id AS fuel_calibration_id,
           CASE WHEN well_formed AND isfinite(max_value) THEN list_sum(list_transform(
               regexp_extract_all(equation, '[-+]?{_TERM}'),
               lambda term: split_part(term, '*', 1)::DOUBLE * pow(max_value, CASE
                   WHEN term LIKE '%^_' THEN right(term, 1)::INT WHEN term LIKE '%x' THEN 1 ELSE 0 END)
           )) END AS litres_at_max,
           CASE WHEN {scrubbed("polynomial_equation")} IS NULL THEN 'no_curve'
                WHEN NOT well_formed THEN 'malformed'
                WHEN (isfinite(max_value) AND isfinite(max_tank_capacity) AND max_tank_capacity > 0) IS NOT TRUE
                THEN 'no_reference'
                WHEN abs(litres_at_max - max_tank_capacity) > 0.05 * max_tank_capacity THEN 'mismatch'
                ELSE 'ok' END AS verdict
    FROM (
        SELECT *, replace(polynomial_equation, ' ', '') AS equation,
               regexp_full_match(equation, '[-+]?{_TERM}([-+]{_TERM})*') AS well_formed
        FROM fuel_calibration_detail
    )
"""

CAPACITY_OUTLIERS = f"""
    SELECT *, median(abs(max_tank_capacity - median_capacity)) OVER (PARTITION BY vehicle_model) AS median_deviation
    FROM (
        SELECT id AS fuel_calibration_id, entity_id, vehicle_model, max_tank_capacity, count(*) OVER model AS peers,
               median(max_tank_capacity) OVER model AS median_capacity
        FROM fuel_calibration_detail JOIN entities ON vehicle_id = entity_id
        WHERE isfinite(max_tank_capacity) AND NOT {is_null_like("vehicle_model")}
        WINDOW model AS (PARTITION BY vehicle_model)
    )
    QUALIFY peers >= 5 AND median_deviation > 0 AND abs(max_tank_capacity - median_capacity) > 5 * median_deviation
"""

BUNDLE_RULES = f"""
    WITH RECURSIVE items AS (
        SELECT DISTINCT id, lower(trim(entry, ' ')) AS item
        FROM (SELECT id, unnest(string_split(available_data_types, ',')) AS entry FROM fuel_calibration_detail)
        WHERE NOT {is_null_like("entry")}
    ), subsets(id, members) AS (
        SELECT id, [item] FROM items
        UNION ALL SELECT id, list_append(members, item) FROM subsets JOIN items USING (id) WHERE item > members[-1]
    ), held AS (
        SELECT members, count(*) AS setups, (SELECT count(DISTINCT id) FROM items) AS n FROM subsets GROUP BY members
    ), rules AS (
        SELECT members, item, count(*) AS together FROM subsets JOIN items USING (id)
        WHERE NOT list_contains(members, item) GROUP BY members, item
    )
    SELECT array_to_string(rules.members, ',') AS antecedent, item AS consequent, together,
           together / given.setups AS confidence, confidence / (implied.setups / implied.n) AS lift
    FROM rules JOIN held given USING (members) JOIN held implied ON implied.members = [item]
    WHERE together * 100 >= given.n AND together * 2 >= given.setups
"""

"""DuckDB reference SQL for the reports."""

from fleetloom.plans.sql import (
    CURRENT_CLIENTS,
    SERVICE_PERIODS,
    STATUS_COUNTS,
    VEHICLES_WITH_MAKERS,
    nonzero_epoch,
    to_ist,
    epoch_to_timestamp,
    is_null_like,
    scrubbed,
)

COMPOSITION_CUBE = f"""
    SELECT grouping(zone, maker, vehicle_type)::INT AS rolled_up, zone, maker, vehicle_type, count(*) AS vehicles,
           count(*) FILTER (status = 1) AS activated, count(DISTINCT client_login_id) AS client_count,
           avg(gross_vehicle_weight) FILTER (isfinite(gross_vehicle_weight)) AS mean_weight
    FROM (
        SELECT {scrubbed("c.zone")} AS zone, {scrubbed("maker")} AS maker, {scrubbed("vehicle_type")} AS vehicle_type,
               e.status, client_login_id, gross_vehicle_weight
        FROM {VEHICLES_WITH_MAKERS} e LEFT JOIN {CURRENT_CLIENTS} c ON client_login_id = login_id
    )
    GROUP BY CUBE (zone, maker, vehicle_type) HAVING count(*) > 0
"""

TOP_MODELS = f"""
    SELECT maker, (row_number() OVER (PARTITION BY maker ORDER BY vehicles DESC, model))::INT AS rank_no, model,
           vehicles, vehicles / sum(vehicles) OVER (PARTITION BY maker) AS share
    FROM (
        SELECT maker, lower(trim(vehicle_model, ' ')) AS model, count(*) AS vehicles FROM {VEHICLES_WITH_MAKERS}
        WHERE NOT {is_null_like("maker")} AND NOT {is_null_like("vehicle_model")} GROUP BY ALL
    )
    QUALIFY rank_no <= 3
"""

STATUS_BY_NETWORK_AND_DEVICE = f"""
    SELECT {scrubbed("p.name")} AS service_provider_name, {scrubbed("m.devicetype")} AS devicetype, {STATUS_COUNTS}
    FROM (
        SELECT status, (SELECT service_provider_id FROM sim_details WHERE id = sim_id) AS provider,
               (SELECT max(device_model_id) FROM device_details WHERE unique_device_id = device_unique_id_fk) AS model
        FROM entities
    )
    LEFT JOIN (SELECT id, name FROM service_providers) p ON provider = p.id
    LEFT JOIN (SELECT id, devicetype FROM device_models) m ON model = m.id
    GROUP BY 1, 2
"""

IDLE_SIMS = """
    SELECT owner_login_id, service_provider_id, count(*) AS idle_sims, count(*) FILTER (spare) AS unfitted,
           count(*) - count(monthly_charges) AS unpriced,
           coalesce(sum(monthly_charges), 0)::DECIMAL(20, 2) AS monthly_cost
    FROM (
        SELECT *, NOT EXISTS (FROM entities WHERE s.id IN (sim_id, sim_id2)) AS spare FROM sim_details s
        WHERE s.status = 1 AND NOT EXISTS (FROM entities e WHERE e.status IN (1, 4) AND s.id IN (sim_id, sim_id2))
    )
    GROUP BY ALL
"""

EXPIRING_DOCUMENTS = """
    SELECT client_login_id, document, count(*) FILTER (good_until < '2026-07-01') AS expired,
           count(*) FILTER (good_until BETWEEN '2026-07-01' AND '2026-07-31') AS due_soon,
           count(*) - count(good_until) AS unknown_date,
           min(good_until) FILTER (good_until >= '2026-07-01') AS next_expiry
    FROM entities
    UNPIVOT INCLUDE NULLS (good_until FOR document IN (insurance_upto, fitment_upto, pucc_upto, permit_valid_upto))
    WHERE status = 1 GROUP BY ALL HAVING expired > 0 OR due_soon > 0
"""

CLIENT_SCORECARDS = f"""
    SELECT login_id, partner_login_id, total_potential_vehicles, count(entity_id) AS vehicles,
           count(*) FILTER (e.status = 1) AS activated, count(*) FILTER (has_curve) AS calibrated,
           count(*) FILTER (e.status = 1 AND is_fuel_sensor = 1 AND NOT has_curve) AS sensors_uncalibrated,
           CASE WHEN total_potential_vehicles > 0 THEN activated / total_potential_vehicles END AS penetration
    FROM {CURRENT_CLIENTS}
    LEFT JOIN (
        SELECT *, EXISTS (FROM fuel_calibration_detail WHERE vehicle_id = entity_id) AS has_curve FROM entities
    ) e ON client_login_id = login_id
    GROUP BY 1, 2, 3
"""

MANAGER_RANKING = f"""
    WITH managed AS (
        SELECT 'zonal' AS manager_role, zonal_manager AS manager_id, login_id FROM {CURRENT_CLIENTS}
        UNION ALL SELECT 'key_account', key_account_manager, login_id FROM {CURRENT_CLIENTS}
    ), portfolios AS (
        SELECT manager_role, manager_id, count(DISTINCT login_id) AS client_count,
               count(*) FILTER (status = 1) AS activated
        FROM managed LEFT JOIN entities ON client_login_id = login_id GROUP BY ALL
    )
    SELECT manager_role, manager_id, {scrubbed("username")} AS username, client_count, activated,
           activated / nullif(sum(activated) OVER (PARTITION BY manager_role), 0) AS share,
           (rank() OVER (PARTITION BY manager_role ORDER BY activated DESC))::INT AS rank_no
    FROM portfolios LEFT JOIN staff_users ON manager_id = id
"""

RESELLER_ROLLUP = f"""
    WITH RECURSIVE accounts AS (
        SELECT login_id, reseller_login_id AS parent,
               (SELECT count(*) FROM entities WHERE client_login_id = login_id) AS own_vehicles
        FROM {CURRENT_CLIENTS}
    ), rooted(login_id, chain) AS (
        SELECT login_id, [login_id] FROM accounts a WHERE NOT EXISTS (FROM accounts WHERE login_id = a.parent)
        UNION ALL SELECT a.login_id, list_append(chain, a.login_id)
        FROM accounts a JOIN rooted ON parent = rooted.login_id
    ), totals AS (
        SELECT above AS login_id, sum(own_vehicles)::BIGINT AS total_vehicles
        FROM (SELECT unnest(chain) AS above, own_vehicles FROM rooted JOIN accounts USING (login_id)) GROUP BY above
    )
    SELECT login_id, chain[1] AS root_login_id, (len(chain) - 1)::INT AS depth, chain IS NULL AS looped,
           own_vehicles, total_vehicles
    FROM accounts LEFT JOIN rooted USING (login_id) LEFT JOIN totals USING (login_id)
"""

_MONTHS_IN_SERVICE = f"""(
    SELECT client_login_id, date_trunc('month', {to_ist(epoch_to_timestamp("came"))})::DATE AS first_month,
           date_trunc('month', {to_ist(epoch_to_timestamp("went"))})::DATE AS last_month
    FROM {SERVICE_PERIODS}
)"""

MONTHLY_FLEET = f"""
    SELECT partner_login_id, month_start, count(*) FILTER (first_month = month_start) AS activations,
           count(*) FILTER (last_month = month_start) AS deactivations,
           count(*) FILTER (first_month <= month_start AND coalesce(last_month > month_start, true)) AS active_at_end
    FROM (
        SELECT *, unnest(generate_series(DATE '2022-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month_start
        FROM {_MONTHS_IN_SERVICE} LEFT JOIN {CURRENT_CLIENTS} ON client_login_id = login_id
    )
    GROUP BY ALL
"""

COHORT_RETENTION = f"""
    SELECT first_month AS cohort_month, months_since, count(*) AS cohort_size,
           count(*) FILTER (coalesce(date_diff('month', first_month, last_month) > months_since, true)) AS retained,
           retained / cohort_size AS retention
    FROM (
        SELECT *, unnest(generate_series(0, date_diff('month', first_month, DATE '2026-06-01')))::INT AS months_since
        FROM {_MONTHS_IN_SERVICE}
    )
    GROUP BY 1, 2
"""

LEAD_TIMES = f"""
    SELECT solution_type, vehicle_type, len(waits) AS vehicles, list_avg(waits) AS mean_seconds,
           {", ".join(f"waits[(vehicles * {percent} + 99) // 100] AS p{percent}_seconds" for percent in (50, 90, 99))}
    FROM (
        SELECT {scrubbed("solution_type")} AS solution_type, {scrubbed("vehicle_type")} AS vehicle_type,
               list_sort(list(activated_at - created_at)) AS waits
        FROM entities WHERE {nonzero_epoch("activated_at")} >= {nonzero_epoch("created_at")} GROUP BY 1, 2
    )
"""

SURVIVAL_CURVES = f"""
    WITH lives AS (
        SELECT {scrubbed("solution_type")} AS solution_type, coalesce(went < cutoff, false) AS ends,
               ((if(ends, went, cutoff) - came) // 86400)::INT AS days_live
        FROM (SELECT *, epoch(TIMESTAMP '2026-07-01')::BIGINT AS cutoff FROM {SERVICE_PERIODS}) WHERE came < cutoff
    ), endings AS (
        SELECT solution_type, days_live,
               (SELECT count(*) FROM lives other WHERE other.solution_type IS NOT DISTINCT FROM own.solution_type
                AND other.days_live >= own.days_live) AS at_risk, count(*) AS ended
        FROM lives own WHERE ends GROUP BY solution_type, days_live
    )
    SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY solution_type ORDER BY days_live) AS survival FROM endings
"""

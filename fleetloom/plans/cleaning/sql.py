"""DuckDB reference SQL for the cleaning queries."""

from fleetloom.plans.sql import (
    to_ist,
    epoch_to_timestamp,
    is_invalid_integer,
    not_nan,
    scrubbed,
)
from fleetloom.sources.schemas import DOUBLE, ENTITIES, TEXT

_CLEANING_EXPRS = {
    field.name: {TEXT: scrubbed, DOUBLE: not_nan}.get(field.dataType, str)(field.name)
    for field in ENTITIES
}
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(clean.{name} IS NULL AND raw.{name} IS NOT NULL, '{name}', NULL)"
    for name in sorted(_CLEANING_EXPRS)
)

SCRUBBED_VEHICLES = f"""
    SELECT entity_id, clean.vehicle_number, clean.engine_number, clean.status, clean.device_unique_id_fk,
           clean.manufacturing_year, clean.fuel_tank_capacity, clean.registration_date, clean.maker_description,
           clean.insurance_upto, clean.sitedetails, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS scrubbed_columns,
           {" + ".join(f"(clean.{name} IS NULL)::INT" for name in _CLEANING_EXPRS)} AS null_count
    FROM (SELECT {", ".join(f"{value} AS {name}" for name, value in _CLEANING_EXPRS.items())} FROM entities) clean
    JOIN entities raw USING (entity_id)
"""

_EPOCH_COLUMNS = (
    "created_at",
    "updated_at",
    "activated_at",
    "deactivated_at",
    "invoice_date",
)

VEHICLE_LOCAL_TIMES = f"""
    SELECT entity_id, {", ".join(f"{to_ist(epoch_to_timestamp(name))} AS {name}" for name in _EPOCH_COLUMNS)},
           len(list_filter([{", ".join(_EPOCH_COLUMNS)}], lambda n: n < 0 OR n > 9223372036))::INT AS out_of_range
    FROM entities
"""

REGISTRATION_TIMES = rf"""
    SELECT entity_id, CASE WHEN year(clock) > 0 THEN clock - to_minutes(coalesce(ahead, 0)) END AS registered_at,
           CASE WHEN registered_at IS NOT NULL THEN 'parsed'
                WHEN {scrubbed("registration_date")} IS NULL THEN 'missing' ELSE 'invalid' END AS outcome
    FROM (
        SELECT *, trim(registration_date, ' ') AS typed,
               CASE WHEN regexp_full_match(typed, '\d\d/\d\d/\d\d\d\d') THEN try_strptime(typed, '%d/%m/%Y')
                    WHEN regexp_full_match(typed, '\d\d\d\d-\d\d-\d\d') THEN try_strptime(typed, '%Y-%m-%d')
                    WHEN regexp_full_match(typed, '\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[-+]\d\d:\d\d)?')
                    THEN try_strptime(typed[1:10] || ' ' || typed[12:19], '%Y-%m-%d %H:%M:%S') END AS clock,
               if(typed[20] = '-', -1, 1)
                   * (try_cast(typed[21:22] AS INT) * 60 + try_cast(typed[24:25] AS INT)) AS ahead
        FROM entities
    )
"""

_INTEGER_COLUMNS = ("manufacturing_year", "no_of_wheels", "unladen_weight")
_INVALID_COLUMN_EXPRS = ", ".join(
    f"if({is_invalid_integer(name)}, '{name}', NULL)" for name in _INTEGER_COLUMNS
)

INTEGER_VALIDATION_RESULTS = f"""
    SELECT entity_id, {", ".join(f"if({is_invalid_integer(n)}, NULL, {not_nan(n)})::BIGINT AS {n}" for n in _INTEGER_COLUMNS)},
           nullif(concat_ws(',', {_INVALID_COLUMN_EXPRS}), '') AS bad_columns, bad_columns IS NULL AS accepted
    FROM entities
"""

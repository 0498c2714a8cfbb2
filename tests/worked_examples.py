"""Edge-case input rows and manually calculated expected results for each report and audit query."""

from collections.abc import Callable
from datetime import date
from decimal import Decimal
from math import inf, nan
from typing import NamedTuple

from fleetloom.plans.audits import queries as audits
from fleetloom.plans.calibrations import queries as calibrations
from fleetloom.plans.changes import queries as changes
from fleetloom.plans.duplicates import queries as duplicates
from fleetloom.plans.reports import queries as reports
from tests.support import epoch, utc

DAY, CUTOFF = 24 * 60 * 60, epoch("2026-07-01")
FIRST_RUN = utc("2026-07-01 12:00")
SECOND_RUN = utc("2026-07-02 00:00")
THIRD_RUN = utc("2026-07-02 12:00")


class Example(NamedTuple):
    """A query test case. ``where`` filters the result before comparison, for queries with many irrelevant rows."""

    query: Callable
    tables: dict[str, list[dict]]
    expected: list[tuple]
    where: str = "true"


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def with_ids(columns: str, *values: tuple, key: str = "id") -> list[dict]:
    """Build rows with sequential IDs in the ``key`` column, starting at 1."""
    return [
        {key: row_id, **row} for row_id, row in enumerate(rows(columns, *values), 1)
    ]


def vehicles(columns: str, *values: tuple) -> list[dict]:
    return with_ids(columns, *values, key="entity_id")


REPORTS = [
    Example(
        reports.fleet_composition_cube,
        {
            "entities": vehicles(
                "client_login_id maker_description vehicle_type status gross_vehicle_weight",
                (10, "TATA Ltd", "Bus", 1, 100.0),
                (None, "tata", " null ", 0, inf),
            ),
            "client_details": with_ids(
                "login_id zone", (10, "Old"), (10, "North"), (None, "Nowhere")
            ),
        },
        [
            (0, None, "tata motors", None, 1, 0, 0, None),
            (0, "North", "tata motors", "Bus", 1, 1, 1, 100.0),
            (1, None, "tata motors", None, 1, 0, 0, None),
            (1, "North", "tata motors", None, 1, 1, 1, 100.0),
            (2, None, None, None, 1, 0, 0, None),
            (2, "North", None, "Bus", 1, 1, 1, 100.0),
            (3, None, None, None, 1, 0, 0, None),
            (3, "North", None, None, 1, 1, 1, 100.0),
            (4, None, "tata motors", None, 1, 0, 0, None),
            (4, None, "tata motors", "Bus", 1, 1, 1, 100.0),
            (5, None, "tata motors", None, 2, 1, 1, 100.0),
            (6, None, None, None, 1, 0, 0, None),
            (6, None, None, "Bus", 1, 1, 1, 100.0),
            (7, None, None, None, 2, 1, 1, 100.0),
        ],
    ),
    Example(
        reports.top_models_per_maker,
        {
            "entities": vehicles(
                "maker_description vehicle_model",
                *[("Volvo", model) for model in (" FH ", "fh", "é", "z", "b", "None")],
                ("Ltd", "fh"),
            )
        },
        [
            ("volvo", 1, "fh", 2, 0.4),
            ("volvo", 2, "b", 1, 0.2),
            ("volvo", 3, "z", 1, 0.2),
        ],
    ),
    Example(
        reports.provider_device_status_matrix,
        {
            "entities": vehicles(
                "sim_id device_unique_id_fk status",
                (1, "d", 1),
                (2, "d", 4),
                (3, None, None),
                (404, "D", 0),
            ),
            "sim_details": with_ids("service_provider_id", (1,), (2,), (3,)),
            "service_providers": with_ids("name", ("Net",), ("Net",), ("NaN",)),
            "device_details": rows(
                "unique_device_id device_model_id",
                ("d", 2),
                ("d", 1),
                ("d", 2),
                (None, 1),
            ),
            "device_models": with_ids("devicetype", ("old",), ("new",)),
        },
        [(None, None, 0, 1, 0, 1), ("Net", "new", 1, 0, 1, 0)],
    ),
    Example(
        reports.idle_sim_cost,
        {
            "sim_details": with_ids(
                "status owner_login_id monthly_charges",
                *[(1, 10, Decimal("0.10"))] * 4,
                (1, None, None),
                (0, 10, Decimal("9.00")),
            ),
            "entities": vehicles(
                "status sim_id sim_id2",
                (1, 1, None),
                (4, None, 2),
                (0, 3, 3),
                (None, 3, 1),
            ),
        },
        [(None, None, 1, 1, 1, Decimal("0.00")), (10, None, 2, 1, 0, Decimal("0.20"))],
    ),
    Example(
        reports.document_expiry_alerts,
        {
            "entities": vehicles(
                "status insurance_upto pucc_upto fitment_upto",
                (1, date(2026, 6, 30), date(2020, 1, 1), date(2026, 8, 1)),
                (1, date(2026, 7, 1), None, None),
                (1, date(2026, 7, 31), None, None),
                (1, date(2026, 8, 1), None, None),
                (0, date(2020, 1, 1), None, date(2020, 1, 1)),
            )
        },
        [
            (None, "insurance_upto", 1, 2, 0, date(2026, 7, 1)),
            (None, "pucc_upto", 1, 0, 3, None),
        ],
    ),
    Example(
        reports.client_fleet_scorecard,
        {
            "client_details": with_ids(
                "login_id partner_login_id total_potential_vehicles",
                (10, 1, 50),
                (10, 2, 1),
                (11, 1, 0),
                (None, 1, 5),
            ),
            "entities": vehicles(
                "client_login_id status is_fuel_sensor",
                (10, 1, 1),
                (10, 1, 1),
                (10, 0, 1),
            ),
            "fuel_calibration_detail": with_ids("vehicle_id", (1,), (1,)),
        },
        [(10, 2, 1, 3, 2, 1, 1, 2.0), (11, 1, 0, 0, 0, 0, 0, None)],
    ),
    Example(
        reports.manager_portfolio,
        {
            "client_details": with_ids(
                "login_id zonal_manager key_account_manager",
                (10, 9, 9),
                (10, 1, 404),
                (11, None, 404),
                (12, 2, 404),
            ),
            "staff_users": with_ids("username", ("north.lead",), ("none",)),
            "entities": vehicles("client_login_id status", (10, 1), (11, 1), (12, 0)),
        },
        [
            ("key_account", 404, None, 3, 2, 1.0, 1),
            ("zonal", None, None, 1, 1, 0.5, 1),
            ("zonal", 1, "north.lead", 1, 1, 0.5, 1),
            ("zonal", 2, None, 1, 0, 0.0, 3),
        ],
    ),
    Example(
        reports.reseller_chain_rollup,
        {
            "client_details": with_ids(
                "login_id reseller_login_id",
                (1, 404),
                (2, 2),
                (2, 1),
                (3, 2),
                (4, 4),
                (5, 4),
            ),
            "entities": vehicles("client_login_id", (1,), (3,), (3,), (5,)),
        },
        [
            (1, 1, 0, False, 1, 3),
            (2, 1, 1, False, 0, 2),
            (3, 1, 2, False, 2, 2),
            (4, None, None, True, 0, None),
            (5, None, None, True, 1, None),
        ],
    ),
    Example(
        reports.monthly_active_fleet,
        {
            "entities": vehicles(
                "activated_at deactivated_at",
                (epoch("2021-05-01"), 0),
                (epoch("2022-01-31 18:29:59"), epoch("2022-01-31 18:30")),
                (epoch("2022-02-10"), epoch("2022-02-09")),
                (0, epoch("2022-02-09")),
            )
        },
        [
            (None, date(2022, 1, 1), 1, 0, 2),
            (None, date(2022, 2, 1), 0, 1, 1),
            (None, date(2026, 6, 1), 0, 0, 1),
        ],
        where="month_start NOT BETWEEN '2022-03-01' AND '2026-05-01'",
    ),
    Example(
        reports.activation_cohort_retention,
        {
            "entities": vehicles(
                "activated_at deactivated_at",
                (epoch("2026-04-30 18:30"), -1),
                (epoch("2026-05-20"), epoch("2026-05-31 18:30")),
                (epoch("2026-05-20"), epoch("2026-05-19")),
                (epoch("2026-06-30 18:30"), None),
            )
        },
        [(date(2026, 5, 1), 0, 2, 2, 1.0), (date(2026, 5, 1), 1, 2, 1, 0.5)],
    ),
    Example(
        reports.activation_lead_time,
        {
            "entities": vehicles(
                "solution_type created_at activated_at",
                *[("", 100, 100 + seconds) for seconds in (0, 10, 20, 70, -1)],
                (None, 0, 5),
                (None, 1, 1700000000000),
            )
        },
        [(None, None, 4, 25.0, 10, 70, 70)],
    ),
    Example(
        reports.vehicle_survival_curve,
        {
            "entities": vehicles(
                "activated_at deactivated_at",
                (CUTOFF - 9 * DAY, CUTOFF - 7 * DAY - 1),
                (CUTOFF - DAY, CUTOFF),
                (CUTOFF - 9 * DAY, CUTOFF - 4 * DAY),
                (CUTOFF - 9 * DAY, 0),
                (CUTOFF, None),
                (CUTOFF - DAY, CUTOFF - 2 * DAY),
            )
        },
        [(None, 1, 4, 1, 0.75), (None, 5, 2, 1, 0.375)],
    ),
]

AUDITS = [
    Example(
        audits.source_column_profile,
        {
            "entities": vehicles(
                "fuel_type eon_voltage",
                ("😀😀😀", 0.0),
                ("a", -0.0),
                ("a ", nan),
                (" ", None),
                (None, None),
            )
        },
        [
            ("entities", "eon_voltage", 5, 2, 1, 1, None),
            ("entities", "fuel_type", 5, 1, 1, 3, 3),
            ("staff_users", "username", 0, 0, 0, 0, None),
        ],
        where="column_name IN ('fuel_type', 'eon_voltage', 'username')",
    ),
    Example(
        audits.orphan_reference_audit,
        {
            "entities": vehicles(
                "client_login_id device_unique_id_fk",
                (10, "d"),
                (404, "D"),
                (404, None),
            ),
            "client_details": with_ids("login_id zonal_manager", (10, 404)),
            "device_details": rows("unique_device_id", ("d",), ("d",), (None,)),
            "vehicle_algo_details": rows("uniqueid", ("d",), ("d",), ("null",)),
        },
        [
            ("client_details", "key_account_manager", 1, 1, 0, 0, 0),
            ("client_details", "zonal_manager", 1, 0, 1, 1, 0),
            ("device_details", "device_model_id", 3, 3, 0, 0, 0),
            ("entities", "client_login_id", 3, 0, 2, 1, 0),
            ("entities", "device_unique_id_fk", 3, 1, 1, 1, 1),
            ("entities", "sim_id", 3, 3, 0, 0, 0),
            ("fuel_calibration_detail", "vehicle_id", 0, 0, 0, 0, 0),
            ("sim_details", "service_provider_id", 0, 0, 0, 0, 0),
            ("vehicle_algo_details", "uniqueid", 3, 0, 1, 1, 2),
        ],
    ),
    Example(
        audits.join_fanout_audit,
        {
            "entities": vehicles(
                "client_login_id device_unique_id_fk",
                (10, "x"),
                (11, "d"),
                (None, "x"),
                (10, None),
            ),
            "client_details": with_ids("login_id", (10,), (11,), (11,)),
            "device_details": rows("unique_device_id", ("d",), ("d",), (None,)),
            "fuel_calibration_detail": with_ids("vehicle_id", (1,), (2,), (2,), (2,)),
        },
        [(2, 2, 3, 2, 12, False), (3, 0, 0, 0, 0, False), (4, 1, 0, 1, 1, True)],
    ),
    Example(
        audits.ownership_mismatch_audit,
        {
            "entities": vehicles(
                "client_login_id sim_id device_unique_id_fk",
                (10, 1, "d"),
                (None, 1, "d"),
                (7, 1, None),
            ),
            "sim_details": with_ids("owner_login_id", (7,)),
            "device_details": rows(
                "unique_device_id owner_login_id",
                ("d", 8),
                ("d", 8),
                ("d", None),
                (None, 8),
            ),
            "fuel_calibration_detail": with_ids(
                "vehicle_id client_login_id", (1, 10), (3, 10)
            ),
        },
        [(1, "device", 8, 10, 2), (1, "sim", 7, 10, 1), (3, "calibration", 10, 7, 1)],
    ),
    Example(
        audits.vehicle_timeline_violations,
        {
            "entities": vehicles(
                "status created_at updated_at activated_at deactivated_at",
                (0, 5, 5, 5, 5),
                (4, 5, 4, 3, 2),
                (1, 5, -1, 0, 2),
                (0, 1700000000000, 5, 5, None),
            )
        },
        [
            (2, "activated_before_created", None),
            (2, "deactivated_before_activated", None),
            (2, "updated_before_created", None),
            (3, "active_without_start", None),
            (4, "inactive_without_end", None),
        ],
    ),
    Example(
        audits.shared_device_overlaps,
        {
            "entities": vehicles(
                "device_unique_id_fk activated_at deactivated_at",
                *[
                    ("shared", *period)
                    for period in [(10, 20), (20, 0), (30, 50), (40, 45), (41, 41)]
                ],
                *[
                    ("handed on", 10, 20),
                    ("handed on", 20, None),
                    ("null", 10, None),
                    ("null", 10, None),
                ],
            )
        },
        [("shared", 4, 3, utc("1970-01-01 00:00:30"))],
    ),
    Example(
        audits.refresh_staleness_report,
        {
            "etl_checkpoints": rows(
                "job_name updated_at",
                *[("profile_cdc", utc("2026-01-01 00:00"))] * 2,
                ("profile_cdc", utc("2026-01-01 11:59:59.9")),
                ("profile_cdc", utc("2026-01-02 12:00")),
                ("other", utc("2026-01-02 00:00")),
            ),
            "entities": vehicles(
                "updated_at",
                (epoch("2026-01-01"),),
                (epoch("2026-01-01 11:59"),),
                (epoch("2026-02-01"),),
                (0,),
            ),
        },
        [
            (utc("2026-01-01"), 0, 1, 0),
            (utc("2026-01-01 11:59:59.9"), 0, 1, 59),
            (utc("2026-01-02 12:00"), 2, 0, None),
        ],
    ),
]

CALIBRATIONS = [
    Example(
        calibrations.calibration_tanks_flatten,
        {
            "fuel_calibration_detail": with_ids(
                "vehicle_id tanks",
                (
                    7,
                    '[{"name": "main", "capacity": 30, "sensor": "a", "x": 1}, {"capacity": 10}, {"name": null}]',
                ),
                (7, '[{"capacity": 0}]'),
                *[
                    (7, tanks_json)
                    for tanks_json in (
                        '[{"capacity": 5}, {"capa',
                        '{"capacity": 5}',
                        "[]",
                        None,
                    )
                ],
            )
        },
        [
            (1, 1, 7, "main", "a", 30.0, 0.75),
            (1, 2, 7, None, None, 10.0, 0.25),
            (1, 3, 7, None, None, None, None),
            (2, 1, 7, None, None, 0.0, None),
        ],
    ),
    Example(
        calibrations.calibration_curve_check,
        {
            "fuel_calibration_detail": with_ids(
                "polynomial_equation max_value max_tank_capacity",
                ("-5 + 5e-1*x^2 + 0.5*x^2 + 1*x", 10.0, 100.0),
                ("106", 10.0, 100.0),
                ("2*x", 10.0, 0.0),
                ("2*x", nan, 100.0),
                ("x + 1", None, None),
                (" None", 10.0, 100.0),
            )
        },
        [
            (1, 105.0, "ok"),
            (2, 106.0, "mismatch"),
            (3, 20.0, "no_reference"),
            (4, None, "no_reference"),
            (5, None, "malformed"),
            (6, None, "no_curve"),
        ],
    ),
    Example(
        calibrations.tank_capacity_outliers,
        {
            "entities": vehicles("vehicle_model", ("many",), ("few",), ("alike",)),
            "fuel_calibration_detail": with_ids(
                "vehicle_id max_tank_capacity",
                *[
                    (1, litres)
                    for litres in (0.0, 97.0, 99.0, 101.0, 103.0, 115.0, inf)
                ],
                *[(2, litres) for litres in (99.0, 100.0, 101.0, 900.0)],
                *[(3, litres) for litres in (50.0, 50.0, 50.0, 50.0, 900.0)],
            ),
        },
        [(1, 1, "many", 0.0, 6, 100.0, 3.0)],
    ),
    Example(
        calibrations.data_type_bundle_rules,
        {
            "fuel_calibration_detail": with_ids(
                "available_data_types",
                ("c, A,b,a",),
                ("a,b,,null",),
                ("a",),
                ("a",),
                (" ,None",),
                (None,),
            )
        },
        [
            ("a", "b", 2, 0.5, 1.0),
            ("a,b", "c", 1, 0.5, 2.0),
            ("a,c", "b", 1, 1.0, 2.0),
            ("b", "a", 2, 1.0, 1.0),
            ("b", "c", 1, 0.5, 2.0),
            ("b,c", "a", 1, 1.0, 1.0),
            ("c", "a", 1, 1.0, 1.0),
            ("c", "b", 1, 1.0, 2.0),
        ],
    ),
]

DUPLICATES = [
    Example(
        duplicates.duplicate_vehicle_survivors,
        {
            "entities": vehicles(
                "vehicle_number updated_at engine_number chassis_number client_login_id",
                ("ab-12 34", 9, "tied", None, 10),
                ("AB1234", 9, "null", None, None),
                ("Ab1234é", 1700000000000, "undated", "only", 11),
                *[("AB-123", 9, None, None, None)] * 2,
            )
        },
        [("AB1234", 3, 2, "tied", "only", 10, 2)],
    ),
    Example(
        duplicates.vehicle_identity_clusters,
        {
            "entities": vehicles(
                "vehicle_number engine_number chassis_number",
                ("NA", None, "ccc-333"),
                ("aaa 111", "BBB222", None),
                ("NA", "bbb222", "CCC333"),
                ("AAA111", "12345", None),
                ("BBB222", "12345", None),
            )
        },
        [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 1, 4), (5, 5, 1)],
    ),
    Example(
        duplicates.similar_client_names,
        {
            "client_details": with_ids(
                "client_name pincode login_id",
                ("Harbour Pvt. Ltd", "001", 10),
                ("HARBOUR", "001", 10),
                ("Habrour", "001", None),
                ("Harbourage", "001", None),
                ("Harbour", "1", 10),
                *[
                    ("Harbo Ltd", "001", 10),
                    ("Harbour", "null", 10),
                    ("Harbour", "null", 10),
                ],
            )
        },
        [(1, 2, "001", 0, True), (1, 3, "001", 2, False), (2, 3, "001", 2, False)],
    ),
]

CHANGES = [
    Example(
        changes.entity_snapshot_diff,
        {
            "entities": vehicles(
                "fuel_type eon_voltage status", *[("diesel", nan, 1)] * 3
            ),
            "entity_changes": with_ids(
                "entity_id op fuel_type eon_voltage status updated_at",
                (1, "update", "petrol", nan, 1, 5),
                (1, "update", "diesel", nan, 1, 6),
                (2, "update", "Diesel", nan, None, 5),
                (3, "delete", "diesel", nan, 1, 5),
                (4, "update", None, None, None, 5),
                (5, "insert", None, None, None, 5),
                (5, "delete", None, None, None, 5),
                key="change_id",
            ),
        },
        [(2, "changed", "fuel_type,status"), (3, "removed", None), (4, "added", None)],
    ),
    Example(
        changes.vehicle_assignment_history,
        {
            "entities": vehicles("status", (1,)),
            "entity_changes": rows(
                "change_id entity_id op status",
                (4, 1, "insert", 0),
                (1, 1, "update", 1),
                *[(2, 1, "update", 0)] * 2,
                (3, 1, "delete", 0),
                (5, 2, "delete", 1),
            ),
        },
        [
            (1, 1, None, None, None, 1, None, 2, False),
            (1, 2, None, None, None, 0, 2, 3, False),
            (1, 3, None, None, None, 0, 4, None, True),
        ],
    ),
    Example(
        changes.late_change_audit,
        {
            "entity_changes": rows(
                "change_id entity_id extracted_at updated_at",
                (5, 1, FIRST_RUN, 60),
                (2, 1, FIRST_RUN, 1700000000000),
                *[(3, 1, SECOND_RUN, 0)] * 2,
                (4, 2, SECOND_RUN, 60),
            )
        },
        [
            (FIRST_RUN, 2, 2, None, 0, 1, 0),
            (SECOND_RUN, 3, 2, utc("1970-01-01 00:01"), 1, 0, 1),
        ],
    ),
    Example(
        changes.fleet_snapshot_backfill,
        {
            "entities": vehicles("status", (1,), (None,)),
            "entity_changes": rows(
                "change_id entity_id op extracted_at status",
                *[(5, 1, "update", FIRST_RUN, 0)] * 2,
                (4, 1, "delete", SECOND_RUN, 1),
                (1, 3, "insert", SECOND_RUN, 4),
                (6, 2, "delete", THIRD_RUN, None),
            ),
        },
        [
            (FIRST_RUN, 2, 0, 1, 0, 1),
            (SECOND_RUN, 3, 0, 1, 1, 1),
            (THIRD_RUN, 2, 0, 1, 1, 0),
        ],
    ),
]

EXAMPLES = {
    example.query.__name__: example
    for example in [*REPORTS, *AUDITS, *CALIBRATIONS, *DUPLICATES, *CHANGES]
}

"""Small source tables of edge-case values. All data is synthetic.

Covers duplicate, orphaned and null keys, tied and boundary timestamps, deliberately malformed text, and skew
(one hot key has about a third of each table's rows). None of these values blocks a refresh.
"""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

from fleetloom.sources import schemas
from tests.support import epoch, utc

NULL_LIKE = ["", " ", "null", " NaN\n", "\xa0", "\u2003None", "\x1fNONE\x85"]
TEXTS = [
    None,
    *NULL_LIKE,
    "nULL",
    "Nan",
    "N/A",
    " x ",
    "x",
    "X",
    "Škoda",
    "\u200b",
    "😀",
    'two\n"lines"',
]
EPOCHS = [None, -1, 0, 1, 9223372036, 9223372037, 1700000000000] + [
    epoch(text) + seconds
    for text in (
        "2021-12-31 18:30",
        "2023-11-05 04:00",
        "2026-03-01 12:00",
        "2026-06-30 18:30",
        "2026-07-01 00:00",
    )
    for seconds in (-1, 0, 86400)
]
BY_TYPE = {
    schemas.TEXT: TEXTS,
    schemas.INT: [None, 0, 1, 1, 1, 4, 7, -3],
    schemas.LONG: [None, 0, 1, 2**53 + 1],
    schemas.DOUBLE: [None, math.nan, math.inf, -math.inf, 0.0, -0.0, 1.5, 120.0, -7.0],
    schemas.MONEY: [None, Decimal("0.00"), Decimal("19.99"), Decimal("99999999.99")],
    schemas.DATE: [
        None,
        *(date(2026, 7, 1) + timedelta(days) for days in (-1, 0, 30, 31)),
    ],
}

LOGINS = [None, 9000, 9000, 9000, 9000, 9000, *range(1, 11)]
DEFAULT_DEVICE_ID = "dv_000000000000000"
DEVICES = [
    None,
    "null",
    "",
    "dv_000000000000001",
    "DV_000000000000001",
    "dv_2 ",
    "dv_2",
    "dv_3",
    *[DEFAULT_DEVICE_ID] * 4,
]
MAKERS = [
    None,
    "NULL",
    "None Ltd",
    "India Motors Pvt Ltd",
    "---",
    "M&M Ltd",
    "Estate Cars",
    "Suzuki Tata",
] + [
    "Leyland, Ashok",
    "BharatBenz",
    "Eicher / Volvo",
    "Škoda Auto Auto",
    *("Veldrak", "Veldrak", "Veldrack Co.", "Veldracks", "Weldrak", "Veld", "Velda"),
]
PARSABLE_SETTINGS = [
    None,
    "",
    "{}",
    "null",
    "[1]",
    '"text"',
    '{"OverallThreshold": 3}',
] + [
    '{"overallThreshold": 0}',
    '{"overallThreshold": 12, "mode": "a\\"b", "on": true}',
    '{"overallThreshold": "7.5", "mode": "true"}',
    ' {\n"overallThreshold" : -2.5e1, "idle": {"overallThreshold": 1, "a": 1, "a": 2}, "curve": [1, "x"]}',
    '{"overallThreshold": "auto", "overallThreshold": 5}',
    '{"overallThreshold": 5, "overallThreshold": null}',
    '{"overallThreshold": "NaN", "": "{"}',
]
MALFORMED_SETTINGS = [" ", '{"overallThreshold": 5, "mo', "{'overallThreshold': 5}"] + [
    f'{{"overallThreshold": {value}}}'
    for value in ('"auto"', '"7 L"', '"7d"', '""', "true", "[5]", '{"v": 5}')
]
REGISTRATIONS = [
    None,
    "nan",
    "applied for",
    "29/02/2024",
    "29/02/2023",
    "01/01/0000",
    " 2007-04-21 ",
] + [
    "\t2007-04-21",
    "2023-02-30",
    "0000-00-00 00:00:00",
    "2023-11-05 01:30:00",
    "2023-03-12T02:30:00Z",
    "2024-01-01T05:30:00+05:30",
    "2024-01-01 23:59:59-08:00",
    "2024-01-01 25:00:00",
]
EQUATIONS = [
    None,
    "None",
    "see file",
    "x",
    "1*x +",
    "2*x^10",
    "100",
    "+1 0*x",
    "1*x+9*x^0",
    "-8.1e-02*x^2 + 1.08E1*x",
]
TANKS = [
    None,
    "[]",
    "[5]",
    "[null]",
    '{"name": "solo"}',
    '[{"name": "main", "capa',
    '[{"name": "a"}, 5]',
] + [
    '[{"name": "main", "capacity": 90, "sensor": "float"}, {"name": null, "capacity": 3e1, "shape": "D"}, {}]',
    ' [{"capacity": 5}, {"capacity": -5}]',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(
        table: str, n_rows: int, primary_key: str | None = None, **pools: list
    ) -> list[dict]:
        pools = {"created_at": EPOCHS, "updated_at": EPOCHS, **pools}
        pools = {
            field.name: pools.get(field.name) or BY_TYPE[field.dataType]
            for field in schemas.SCHEMAS[table]
        }
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(n_rows)
        ]
        return (
            [{**row, primary_key: row_id} for row_id, row in enumerate(rows, 1)]
            if primary_key
            else rows
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
        return rng.sample(rows, len(rows))

    serials = [
        None,
        "NA",
        "null",
        "ab-12 3",
        *(f"{prefix}{n:04}" for prefix in ("ab ", "AB-") for n in range(90)),
    ]
    vehicle_pools = {
        **dict.fromkeys(
            ("activated_at", "deactivated_at", "date_of_activation", "invoice_date"),
            EPOCHS,
        ),
        **dict.fromkeys(("vehicle_number", "engine_number", "chassis_number"), serials),
        **dict.fromkeys(
            ("manufacturing_year", "no_of_wheels"),
            [None, math.nan, -0.0, 2019.0, -(2.0**63)],
        ),
        **dict.fromkeys(("sim_id", "sim_id2"), [None] * 30 + list(range(60))),
        **dict.fromkeys(
            ("vehicle_type", "solution_type"),
            [None, "nan", "Truck", "Truck", "truck", "Bus"],
        ),
        "unladen_weight": [*BY_TYPE[schemas.DOUBLE], 2.0**63],
        "client_login_id": [*LOGINS, 404],
        "device_unique_id_fk": [*DEVICES, "dv_unknown"],
        "maker_description": MAKERS,
        "vehicle_model": [
            None,
            "null",
            "Ace",
            "Ace",
            "Ace",
            " ACE ",
            "Élan",
            "Zed",
            "\tZed",
        ],
        "registration_date": REGISTRATIONS,
    }
    timestamps = [
        utc(text) + timedelta(minutes=minutes, microseconds=micros)
        for text in (
            "2023-11-05 04:00",
            "2026-03-01 12:00",
            "2026-05-01 00:00",
            "2026-07-01 00:00",
        )
        for minutes in (0, 30, 60, 24 * 60)
        for micros in (-1, 0, 0, 1)
    ]
    history_pools = {
        "uniqueid": DEVICES,
        "created_at": [None, *timestamps[:3]],
        "updated_at": [None, None, *timestamps],
    }
    latest_pools = {**history_pools, "updated_at": [utc("2026-07-20")]}
    settings = generate_rows(
        "vehicle_algo_details",
        200,
        algo_params=PARSABLE_SETTINGS + MALFORMED_SETTINGS,
        **history_pools,
    )
    for device in dict.fromkeys(DEVICES):
        settings += generate_rows(
            "vehicle_algo_details",
            3,
            algo_params=PARSABLE_SETTINGS,
            **latest_pools | {"uniqueid": [device]},
        )
    managers = [None, 1, 2, 3, 404]
    clients = generate_rows(
        "client_details",
        60,
        "id",
        login_id=[None, 9000, *range(1, 30)],
        partner_login_id=[None, 7001, 7001, 7002],
        reseller_login_id=[None, None, 404, 9000, *range(1, 30)],
        zonal_manager=managers,
        key_account_manager=managers,
        pincode=[None, "null", "010000", "010000", "010000", "10000"],
        client_name=[
            None,
            "Acme Ltd",
            "Acme Haul",
            "ACME-HAUL, Inc",
            "Acme Hauls",
            "Acne Hau",
            "Amce Haul",
            "Zenith",
        ],
    )
    calibrations = generate_rows(
        "fuel_calibration_detail",
        120,
        "id",
        vehicle_id=[None, 404, *[1] * 20, *range(1, 40)],
        client_login_id=LOGINS,
        calibration_filename=[
            None,
            "null",
            "a.xlsx",
            ".xlsx",
            "a.XLSX",
            "a.xlsx ",
            "a.xlsx\n",
        ],
        polynomial_equation=EQUATIONS,
        max_value=[None, math.nan, math.inf, 0.0, 10.0, 10.0, 10.0],
        max_tank_capacity=[
            None,
            math.nan,
            math.inf,
            0.0,
            1000.0,
            *map(float, range(94, 108)),
        ],
        tanks=TANKS,
        available_data_types=[
            None,
            "",
            " ,null",
            "can",
            "CAN, obd,can",
            "obd,can,ble",
            "ble,\tobd",
            "analog,ble",
        ],
    )
    changes = generate_rows(
        "entity_changes",
        150,
        "change_id",
        op=["insert", "update", "update", "delete", "DELETE"],
        extracted_at=[
            utc("2026-07-01") + timedelta(hours=12 * run) for run in range(1, 7)
        ],
        entity_id=[*[2] * 20, *range(70, 105)],
        **vehicle_pools,
    )
    devices = generate_rows(
        "device_details",
        20,
        unique_device_id=DEVICES[:-3],
        device_model_id=[None, 1, 2, 404],
        owner_login_id=LOGINS,
    )
    checkpoints = generate_rows(
        "etl_checkpoints",
        40,
        job_name=["profile_cdc", "profile_cdc", "other"],
        table_name=["entities", "other"],
        last_sync_ts=[None, *timestamps[:20]],
        updated_at=timestamps,
    )
    return {
        "entities": generate_rows("entities", 90, "entity_id", **vehicle_pools),
        "client_details": [
            *clients,
            {"id": 0, "login_id": 9000, "partner_login_id": 7001},
        ],
        "staff_users": generate_rows("staff_users", 3, "id"),
        "sim_details": generate_rows(
            "sim_details",
            50,
            "id",
            service_provider_id=[None, 1, 2, 3, 404],
            owner_login_id=LOGINS,
        ),
        "service_providers": generate_rows(
            "service_providers", 3, "id", name=["none", " Net ", "Net"]
        ),
        "device_details": with_duplicates(devices),
        "device_models": generate_rows("device_models", 2, "id"),
        "fuel_calibration_detail": calibrations,
        "vehicle_algo_details": with_duplicates(settings),
        "entity_changes": with_duplicates(changes),
        "etl_checkpoints": with_duplicates(checkpoints),
    }

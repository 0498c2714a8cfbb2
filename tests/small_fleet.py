"""Fleet test data that is small enough to calculate the expected profile by hand."""

from tests.support import epoch, utc


def build_small_fleet() -> dict[str, list[dict]]:
    def build_algo_row(
        device_id: str | None, updated_at: str | None, created_at: str, threshold: str
    ) -> dict:
        return {
            "uniqueid": device_id,
            "updated_at": updated_at and utc(updated_at),
            "created_at": utc(created_at),
            "algo_params": f'{{"overallThreshold": {threshold}}}',
        }

    bowser_id = "dv_000000000000001"
    return {
        "entities": [
            {
                "entity_id": 1,
                "client_login_id": 10,
                "sim_id": 20,
                "device_unique_id_fk": bowser_id,
                "status": 1,
                "maker_description": "Tata Motors Ltd.",
                "manufacturing_year": 2019.0,
                "video_telematics_type": "vehicle's",
                "updated_at": epoch("2026-06-01"),
            },
            {
                "entity_id": 2,
                "client_login_id": 10,
                "device_unique_id_fk": "unknown",
                "maker_description": "None Ltd",
            },
            {"entity_id": 3, "status": 4},
            {
                "entity_id": 4,
                "client_login_id": 10,
                "device_unique_id_fk": "null",
                "status": 9,
            },
            {
                "entity_id": 5,
                "client_login_id": 11,
                "manufacturing_year": 2019.5,
                "updated_at": epoch("2026-06-30"),
            },
            {"entity_id": 6, "client_login_id": 404, "updated_at": 1700000000000},
        ],
        "client_details": [
            {
                "id": 1,
                "login_id": 10,
                "partner_login_id": 7001,
                "client_name": " Acme ",
                "zonal_manager": 30,
                "key_account_manager": 404,
                "status": 0,
                "video_telematics_type": "client's",
            },
            {"id": 2, "partner_login_id": 7001, "client_name": "No login"},
            {"id": 3, "login_id": 11, "partner_login_id": 7002},
        ],
        "staff_users": [{"id": 30, "username": "north.lead"}],
        "sim_details": [{"id": 20, "service_provider_id": 40}],
        "service_providers": [{"id": 40, "name": "Net"}],
        "device_details": [
            {"unique_device_id": device_id, "device_model_id": 50}
            for device_id in (bowser_id, "null")
        ],
        "device_models": [{"id": 50, "model_name": "T1"}],
        "fuel_calibration_detail": [
            {"id": 1, "vehicle_id": 1, "calibration_filename": "a.xlsx"},
            {"id": 2, "vehicle_id": 1, "calibration_filename": "b.csv"},
        ],
        "vehicle_algo_details": [
            build_algo_row(bowser_id, "2026-01-03", "2026-01-01", "8"),
            build_algo_row(bowser_id, "2026-01-03", "2026-01-02", "7"),
            build_algo_row(bowser_id, "2026-01-02", "2026-01-01", '"abc"'),
            build_algo_row(bowser_id, None, "2026-01-09", "9"),
            build_algo_row(None, "2026-01-01", "2026-01-01", "3"),
            build_algo_row("null", "2026-01-01", "2026-01-01", "4"),
            build_algo_row("null", "2026-01-02", "2026-01-01", "null"),
        ],
    }

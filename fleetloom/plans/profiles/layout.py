"""Profile table columns and the source columns required to build them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetloom.operators.columns import AUDIT_COLUMNS
from fleetloom.sources.catalog import Source, SourceTable, load_sources
from fleetloom.sources.parquet import ParquetFolder
from fleetloom.sources.schemas import SCHEMAS

# Profile table columns, in the order downstream consumers expect.
PROFILE_COLUMNS = tuple("""
    entity_id vehicle_number engine_number speed_sensor_type vehicle_type vehicle_model vehicle_make
    created_at_entity updated_at_entity activated_at deactivated_at date_of_activation invoice_date status
    client_login_id device_unique_id_fk fuel_type engine_specification gross_vehicle_weight manufacturing_year
    vehicle_segment equipment_type_class vehicle_wheeler application adblue_capacity solution_type is_dual_engine
    ported_vehicle dg_set_type construction_vehicle_type vehicle_registration_number registration_date
    vehicle_category_code vehicle_category_description vehicle_class_description maker_description maker_model
    body_type_description emission_norms_description number_of_axles haulage_type no_of_wheels
    passengervehicletype transportation_vehicle_type eon_voltage eoff_voltage

    client_name_client pincode created_at_client updated_at_client partner_login_id zone service_type
    channel_partner_type service_provider_name total_potential_vehicles zonal_manager_client
    key_account_manager_client

    fuel_sensor_type min_tank_capacity min_value max_tank_capacity max_value calibration_filename
    calibration_file_encoded has_secondary_tank secondary_tank_max_value secondary_tank_calibration_filename
    secondary_tank_fuel_sensor_type secondary_tank_min_capacity secondary_tank_max_capacity use_house_algo
    overall_threshold fuel_sensor_algo obd_algo prefered_data_type available_data_types has_in_same_tank
    fuel_sensor_names is_dual_sensor

    model_name devicetype video_telematics_id video_telematics_type is_bowser_vehicle created_at updated_at
    """.split())

# Source columns that get a suffix in the profile to identify their source table.
VEHICLE_RENAMES = {"created_at": "created_at_entity", "updated_at": "updated_at_entity"}
CLIENT_RENAMES = {
    name: f"{name}_client"
    for name in (
        "client_name",
        "created_at",
        "updated_at",
        "zonal_manager",
        "key_account_manager",
    )
}

# Profile columns stored as epoch seconds in the sources. date_of_activation stays numeric.
EPOCH_COLUMNS = (
    "created_at_entity",
    "updated_at_entity",
    "activated_at",
    "deactivated_at",
    "invoice_date",
    "created_at_client",
    "updated_at_client",
)
TIMESTAMP_COLUMNS = (*EPOCH_COLUMNS, *AUDIT_COLUMNS)

# Integer profile columns that arrive as floating point. Other integer columns are validated on read.
INTEGER_COLUMNS = ("manufacturing_year", "no_of_wheels")

# Join and ordering columns for each source. The first is the join key that other tables reference.
JOIN_COLUMNS = {
    "entities": ("entity_id", "sim_id"),
    "client_details": ("login_id",),
    "staff_users": ("id",),
    "sim_details": ("id", "service_provider_id"),
    "service_providers": ("id",),
    "device_details": ("unique_device_id", "device_model_id"),
    "device_models": ("id",),
    "fuel_calibration_detail": ("vehicle_id",),
    "vehicle_algo_details": ("uniqueid", "created_at", "updated_at"),
}
JOIN_KEYS = {name: columns[0] for name, columns in JOIN_COLUMNS.items()}
SOURCE_NAMES = tuple(JOIN_COLUMNS)

# Source name to table name in the telematics platform database. All other sources are back-office tables.
PLATFORM_TABLES = {
    "staff_users": "users",
    "vehicle_algo_details": "vehicle_algo_details",
}
BACK_OFFICE_TABLES = tuple(name for name in SOURCE_NAMES if name not in PLATFORM_TABLES)

_RENAMED_OR_DERIVED = {
    "entities": VEHICLE_RENAMES,
    "client_details": CLIENT_RENAMES,
    "staff_users": ("username",),
    "service_providers": ("name",),
    "vehicle_algo_details": ("algo_params",),
}
_SPLIT_COLUMNS = {
    "entities": "entity_id",
    "device_details": "created_at",
    "vehicle_algo_details": "updated_at",
}


def get_required_columns(source_name: str) -> list[str]:
    """Return the columns the profile needs from a source. Contact and tax details are excluded."""
    passthrough_columns = set(PROFILE_COLUMNS) - set(AUDIT_COLUMNS)
    if source_name != "entities":
        passthrough_columns -= set(SCHEMAS["entities"].names)
    required_columns = {
        *passthrough_columns,
        *JOIN_COLUMNS[source_name],
        *_RENAMED_OR_DERIVED.get(source_name, ()),
    }
    return [name for name in SCHEMAS[source_name].names if name in required_columns]


def build_profile_catalog(
    back_office: Source, platform: Source | None = None, partner_id: int | None = None
) -> dict[str, SourceTable]:
    """Build a catalog of the nine sources, pruning unused columns and optionally filtering clients by partner.

    Without ``platform``, all tables are read from ``back_office`` by source name, as in an extract directory.
    """
    catalog = {}
    for name in SOURCE_NAMES:
        on_platform = platform is not None and name in PLATFORM_TABLES
        filter_by_partner = name == "client_details" and partner_id is not None
        catalog[name] = SourceTable(
            source=platform if on_platform else back_office,
            name=PLATFORM_TABLES[name] if on_platform else name,
            schema=StructType(
                [SCHEMAS[name][column] for column in get_required_columns(name)]
            ),
            row_filter=(
                f"partner_login_id = {partner_id:d}" if filter_by_partner else None
            ),
            split_by=_SPLIT_COLUMNS.get(name, "id"),
        )
    return catalog


def read_profile_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the required columns of the nine sources from an extract directory, for all partners."""
    return load_sources(spark, build_profile_catalog(ParquetFolder(data_dir)))

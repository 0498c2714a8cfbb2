"""Source table schemas. Timestamps stored as ``long`` are Unix epoch seconds."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ENTITIES = _build_schema(
    entity_id=LONG,
    vehicle_number=TEXT,
    engine_number=TEXT,
    chassis_number=TEXT,
    speed_sensor_type=TEXT,
    vehicle_type=TEXT,
    vehicle_model=TEXT,
    vehicle_make=TEXT,
    created_at=LONG,
    updated_at=LONG,
    activated_at=LONG,
    deactivated_at=LONG,
    date_of_activation=LONG,
    invoice_date=LONG,
    status=INT,
    client_login_id=LONG,
    device_unique_id_fk=TEXT,
    sim_id=LONG,
    sim_id2=LONG,
    fuel_type=TEXT,
    engine_specification=TEXT,
    is_fuel_sensor=INT,
    gross_vehicle_weight=DOUBLE,
    unladen_weight=DOUBLE,
    manufacturing_year=DOUBLE,
    vehicle_segment=TEXT,
    equipment_type_class=TEXT,
    vehicle_wheeler=TEXT,
    application=TEXT,
    fuel_tank_capacity=DOUBLE,
    adblue_capacity=DOUBLE,
    solution_type=TEXT,
    is_dual_engine=LONG,
    ported_vehicle=LONG,
    odometer_distance=DOUBLE,
    client_name=TEXT,
    zonal_manager=LONG,
    key_account_manager=LONG,
    video_telematics_id=TEXT,
    video_telematics_type=TEXT,
    dg_set_type=TEXT,
    construction_vehicle_type=TEXT,
    vehicle_registration_number=TEXT,
    registration_date=TEXT,
    state_code=TEXT,
    vehicle_category_code=TEXT,
    vehicle_category_description=TEXT,
    vehicle_class_description=TEXT,
    maker_description=TEXT,
    maker_model=TEXT,
    body_type_description=TEXT,
    emission_norms_description=TEXT,
    insurance_upto=DATE,
    fitment_upto=DATE,
    pucc_upto=DATE,
    permit_valid_upto=DATE,
    number_of_axles=INT,
    haulage_type=TEXT,
    no_of_wheels=DOUBLE,
    passengervehicletype=TEXT,
    transportation_vehicle_type=TEXT,
    eon_voltage=DOUBLE,
    eoff_voltage=DOUBLE,
    sitedetails=TEXT,
)

CLIENT_DETAILS = _build_schema(
    id=LONG,
    login_id=LONG,
    client_name=TEXT,
    email=TEXT,
    contact_number=TEXT,
    pan_number=TEXT,
    address=TEXT,
    pincode=TEXT,
    created_at=LONG,
    updated_at=LONG,
    status=INT,
    partner_login_id=LONG,
    reseller_login_id=LONG,
    zonal_manager=LONG,
    key_account_manager=LONG,
    video_telematics_type=TEXT,
    total_potential_vehicles=INT,
    zone=TEXT,
    service_type=TEXT,
    channel_partner_type=TEXT,
)

STAFF_USERS = _build_schema(id=LONG, username=TEXT)

SIM_DETAILS = _build_schema(
    id=LONG,
    phone_number=TEXT,
    sim_number=TEXT,
    monthly_charges=MONEY,
    created_at=LONG,
    updated_at=LONG,
    status=INT,
    service_provider_id=LONG,
    owner_login_id=LONG,
)

SERVICE_PROVIDERS = _build_schema(
    id=LONG, name=TEXT, created_at=LONG, updated_at=LONG, status=INT
)

DEVICE_DETAILS = _build_schema(
    serial_num=TEXT,
    imei_num=TEXT,
    unique_device_id=TEXT,
    created_at=LONG,
    updated_at=LONG,
    status=INT,
    device_model_id=LONG,
    manufacturer_id=LONG,
    owner_login_id=LONG,
    is_panic_enabled=INT,
)

DEVICE_MODELS = _build_schema(
    id=LONG,
    model_name=TEXT,
    version=TEXT,
    devicetype=TEXT,
    description=TEXT,
    max_price=MONEY,
    manufacturer_id=LONG,
    created_at=LONG,
    updated_at=LONG,
    status=INT,
)

FUEL_CALIBRATION_DETAIL = _build_schema(
    id=LONG,
    vehicle_id=LONG,
    client_login_id=LONG,
    polynomial_equation=TEXT,
    fuel_sensor_type=TEXT,
    min_tank_capacity=DOUBLE,
    min_value=DOUBLE,
    max_tank_capacity=DOUBLE,
    max_value=DOUBLE,
    created_at=LONG,
    updated_at=LONG,
    status=INT,
    calibration_filename=TEXT,
    has_secondary_tank=INT,
    secondary_tank_max_value=DOUBLE,
    secondary_tank_calibration_filename=TEXT,
    secondary_tank_fuel_sensor_type=TEXT,
    secondary_tank_min_capacity=DOUBLE,
    secondary_tank_max_capacity=DOUBLE,
    use_house_algo=LONG,
    fuel_sensor_algo=TEXT,
    obd_algo=TEXT,
    prefered_data_type=TEXT,
    available_data_types=TEXT,
    has_in_same_tank=LONG,
    fuel_sensor_names=TEXT,
    is_dual_sensor=INT,
    tanks=TEXT,
)

VEHICLE_ALGO_DETAILS = _build_schema(
    uniqueid=TEXT, algo_params=TEXT, created_at=TIMESTAMP, updated_at=TIMESTAMP
)

ETL_CHECKPOINTS = _build_schema(
    job_name=TEXT, table_name=TEXT, last_sync_ts=TIMESTAMP, updated_at=TIMESTAMP
)

# Each change record contains the full after-image of the vehicle row.
ENTITY_CHANGES = StructType(
    [*_build_schema(change_id=LONG, op=TEXT, extracted_at=TIMESTAMP), *ENTITIES]
)

SCHEMAS = {
    "entities": ENTITIES,
    "client_details": CLIENT_DETAILS,
    "staff_users": STAFF_USERS,
    "sim_details": SIM_DETAILS,
    "service_providers": SERVICE_PROVIDERS,
    "device_details": DEVICE_DETAILS,
    "device_models": DEVICE_MODELS,
    "fuel_calibration_detail": FUEL_CALIBRATION_DETAIL,
    "vehicle_algo_details": VEHICLE_ALGO_DETAILS,
    "etl_checkpoints": ETL_CHECKPOINTS,
    "entity_changes": ENTITY_CHANGES,
}

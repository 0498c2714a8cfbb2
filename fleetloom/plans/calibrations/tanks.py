"""Extract and validate tank capacities from fuel calibrations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.json_values import parse_json_objects, parse_number
from fleetloom.functions.nulls import is_null_like, nullify_null_tokens
from fleetloom.functions.numbers import finite_or_null
from fleetloom.functions.polynomials import evaluate_polynomial, is_polynomial
from fleetloom.operators.joins import lookup
from fleetloom.operators.quantiles import cumulative_distribution, median_of
from fleetloom.storage import materialize


def flatten_tanks(calibrations: DataFrame) -> DataFrame:
    """Explode each calibration's JSON array into one row per tank, with its share of the total capacity."""

    def parse_capacity(tank: Column) -> Column:
        return tank.withField("capacity", parse_number(tank["capacity"]))

    total_capacity = F.aggregate(
        "tanks", F.lit(0.0), lambda acc, tank: acc + F.zeroifnull(tank["capacity"])
    )
    return (
        calibrations.withColumn(
            "tanks",
            F.transform(
                parse_json_objects("tanks", ("name", "sensor", "capacity")),
                parse_capacity,
            ),
        )
        .withColumn("total", total_capacity)
        # A non-outer explode would make Spark parse each array two more times to filter out empty ones.
        .select(
            "id",
            "vehicle_id",
            "total",
            F.posexplode_outer("tanks").alias("position", "tank"),
        )
        .filter(F.isnotnull("position"))
        .select(
            F.col("id").alias("fuel_calibration_id"),
            (F.col("position") + 1).alias("tank_no"),
            "vehicle_id",
            F.col("tank.name").alias("tank_name"),
            "tank.sensor",
            "tank.capacity",
            F.try_divide("tank.capacity", "total").alias("capacity_share"),
        )
    )


def validate_curves(calibrations: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Evaluate each curve at the full-tank reading and compare the result with the declared capacity."""
    equation = F.col("polynomial_equation")
    reading = finite_or_null("max_value")
    capacity = finite_or_null("max_tank_capacity")
    status = (
        F.when(F.isnull(nullify_null_tokens(equation)), "no_curve")
        .when(~is_polynomial(equation), "malformed")
        .when(reading.isNull() | capacity.isNull() | (capacity <= 0), "no_reference")
        .when(
            F.abs(F.col("litres_at_max") - capacity) > tolerance * capacity, "mismatch"
        )
        .otherwise("ok")
    )
    return calibrations.withColumn(
        "litres_at_max", evaluate_polynomial(equation, reading)
    ).select(
        F.col("id").alias("fuel_calibration_id"),
        "litres_at_max",
        status.alias("verdict"),
    )


def find_capacity_outliers(
    vehicles: DataFrame,
    calibrations: DataFrame,
    min_group_size: int = 5,
    max_deviations: float = 5.0,
) -> DataFrame:
    """Return calibrations whose capacity is far from the median for their vehicle model.

    Distance is measured in median absolute deviations (MAD), which is robust to the outliers themselves.
    """
    models = vehicles.select("entity_id", "vehicle_model").filter(
        ~is_null_like("vehicle_model")
    )
    tanks = calibrations.filter(
        F.isnotnull(finite_or_null("max_tank_capacity"))
    ).select(
        F.col("id").alias("fuel_calibration_id"),
        F.col("vehicle_id").alias("entity_id"),
        "max_tank_capacity",
    )
    tanks = lookup(tanks, models, "entity_id", "inner")
    tanks = materialize(
        tanks.select(
            "fuel_calibration_id", "entity_id", "vehicle_model", "max_tank_capacity"
        ),
        "tanks",
    )
    median_by_model = (
        cumulative_distribution(tanks, ["vehicle_model"], "max_tank_capacity")
        .groupBy("vehicle_model")
        .agg(
            F.max("group_size").alias("peers"),
            median_of("max_tank_capacity").alias("median_capacity"),
        )
        .filter(F.col("peers") >= min_group_size)
    )
    deviations = lookup(
        tanks, materialize(median_by_model, "medians"), "vehicle_model", "inner"
    ).withColumn(
        "deviation", F.abs(F.col("max_tank_capacity") - F.col("median_capacity"))
    )
    mad_by_model = (
        cumulative_distribution(deviations, ["vehicle_model"], "deviation")
        .groupBy("vehicle_model")
        .agg(median_of("deviation").alias("median_deviation"))
        .filter(F.col("median_deviation") > 0)
    )
    return (
        lookup(deviations, mad_by_model, "vehicle_model", "inner", keys_from=tanks)
        .filter(F.col("deviation") > max_deviations * F.col("median_deviation"))
        .drop("deviation")
    )

"""Approximate aggregations over the settings history using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.times import month_start
from fleetloom.plans.settings.thresholds import with_threshold

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 2000
PERCENTILES = (5, 25, 50, 75, 95, 99)


def build_monthly_device_sketches(settings: DataFrame) -> DataFrame:
    """Count ``versions`` and build a mergeable HyperLogLog ``sketch`` of reconfigured devices per UTC month."""
    # Hash IDs first because the sketch would skip the empty string, which is a valid ID here.
    sketch = F.hll_sketch_agg(F.xxhash64("uniqueid"), SKETCH_BITS)
    return (
        settings.dropna(subset=["uniqueid", "updated_at"])
        .groupBy(month_start("updated_at").alias("month_start"))
        .agg(F.count("*").alias("versions"), sketch.alias("sketch"))
    )


def estimate_devices_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into version counts and distinct device estimates per month, per year and overall."""
    date_str = F.col("month_start").cast("string")
    periods = F.array(
        F.substring_index(date_str, "-", 2),
        F.substring_index(date_str, "-", 1),
        F.lit("all"),
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("versions").alias("versions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        )
    )


def compute_monthly_threshold_quantiles(
    settings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate threshold percentiles per UTC month, excluding missing and unreadable values."""
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = (
        with_threshold(settings.filter(F.isnotnull("updated_at")))
        .groupBy(month_start("updated_at").alias("month_start"))
        .agg(
            F.count("overall_threshold").alias("versions"),
            F.percentile_approx(
                "overall_threshold", probabilities, QUANTILE_ACCURACY
            ).alias("thresholds"),
        )
    )
    return monthly_quantiles.select(
        "*", F.posexplode("thresholds").alias("position", "threshold")
    ).select(
        "month_start",
        F.get(F.lit(list(percentiles)), "position").alias("percentile"),
        "versions",
        "threshold",
    )

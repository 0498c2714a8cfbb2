"""Segment clients by the mix of vehicle types in their fleets."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.concurrency import run_concurrently
from fleetloom.storage import materialize

# The vehicle types counted in each fleet share feature.
FLEET_SHARES = {
    "goods_share": ("Truck", "Trailer"),
    "people_share": ("Bus", "Car"),
    "equipment_share": ("Equipment",),
    "genset_share": ("Genset",),
}


def compute_fleet_mix(vehicles: DataFrame) -> DataFrame:
    """Return each client's vehicle count and the share of its fleet in each vehicle category."""
    shares = [
        (F.count_if(F.col("vehicle_type").isin(*types)) / F.count("*")).alias(name)
        for name, types in FLEET_SHARES.items()
    ]
    client_vehicles = vehicles.filter(F.isnotnull("client_login_id"))
    return client_vehicles.groupBy("client_login_id").agg(
        F.count("*").alias("vehicles"), *shares
    )


def cluster_clients(
    vehicles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add a k-means ``cluster_no`` to :func:`compute_fleet_mix`, trying several seeds to avoid poor local optima."""
    fleet_mix = materialize(compute_fleet_mix(vehicles), "fleets")
    if fleet_mix.select(*FLEET_SHARES).distinct().count() < 2:
        return fleet_mix.withColumn("cluster_no", F.lit(0))
    features = VectorAssembler(
        inputCols=list(FLEET_SHARES), outputCol="features"
    ).transform(fleet_mix)

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, predictionCol="cluster_no").fit(
            features
        )

    models = run_concurrently(fleet_mix.sparkSession, range(num_runs), fit)
    return (
        min(models.values(), key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )

"""Entry points that run the models on a directory of extracts: train, save, then score with the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.config import ACTIVATED, DEACTIVATED
from fleetloom.plans.models.clusters import cluster_clients
from fleetloom.plans.models.predictors import (
    DeactivationRiskModel,
    SegmentModel,
    TankCapacityModel,
)
from fleetloom.plans.models.supervised import VehicleModel
from fleetloom.sources.catalog import read_extract
from fleetloom.storage import create_scratch_folder


def segment_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the segment of every vehicle."""
    return _train_and_score(SegmentModel, read_extract(spark, data_dir, "entities"))


def tank_capacity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fuel tank capacity of every vehicle."""
    return _train_and_score(
        TankCapacityModel, read_extract(spark, data_dir, "entities")
    )


def deactivation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the deactivation risk of every activated or deactivated vehicle."""
    vehicles = read_extract(spark, data_dir, "entities").filter(
        F.col("status").isin(ACTIVATED, DEACTIVATED)
    )
    return _train_and_score(DeactivationRiskModel, vehicles)


def client_fleet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into four clusters by fleet mix."""
    return cluster_clients(read_extract(spark, data_dir, "entities"))


def _train_and_score(model_cls: type[VehicleModel], vehicles: DataFrame) -> DataFrame:
    model = model_cls(create_scratch_folder(vehicles.sparkSession, "model"))
    model.train(vehicles)
    return model.score(vehicles)

"""Models that predict a vehicle's segment, tank capacity and deactivation risk."""

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.config import ACTIVATED, DEACTIVATED
from fleetloom.functions.nulls import nullify_null_tokens
from fleetloom.functions.numbers import finite_or_null
from fleetloom.functions.times import set_epoch
from fleetloom.operators.joins import lookup
from fleetloom.plans.models.supervised import NumericModel, VehicleModel

_SECONDS_PER_YEAR = 365.25 * 24 * 60 * 60
_TREE_PARAMS = {"maxDepth": 8, "maxBins": 64, "minInstancesPerNode": 5, "seed": 0}

# Feature sets to group by. The segment model learns one rule per group in each set.
_SEGMENT_GROUPING_SETS = (
    (),
    ("vehicle_type",),
    ("body_type_description",),
    ("weight_band",),
    ("number_of_axles", "no_of_wheels"),
    ("vehicle_type", "body_type_description"),
    ("vehicle_type", "number_of_axles", "no_of_wheels"),
    ("vehicle_type", "weight_class"),
    ("vehicle_type", "weight_band"),
)


def _build_physical_features() -> dict[str, Column]:
    # Use -1 as a sentinel so that a tree can split missing values from all valid measurements.
    names = ("gross_vehicle_weight", "number_of_axles", "no_of_wheels")
    return {
        name: F.coalesce(finite_or_null(F.col(name).cast("double")), F.lit(-1.0))
        for name in names
    }


class SegmentModel(VehicleModel):
    """A decision list for the vehicle segment, which is mostly determined by the type and weight class.

    Each group of similar vehicles has a rule predicting its most frequent segment, and the matching rule with the
    highest confidence is applied. Rules are stored in a table, so segment and feature cardinality is not limited.
    """

    label_column, prediction_column, prediction_type = (
        "known_segment",
        "predicted_segment",
        "string",
    )

    def label(self) -> Column:
        return nullify_null_tokens("vehicle_segment")

    def categories(self) -> dict[str, Column]:
        return {
            name: nullify_null_tokens(name)
            for name in ("vehicle_type", "body_type_description")
        }

    def numbers(self) -> dict[str, Column]:
        return _build_physical_features()

    def fit(self, train_df: DataFrame) -> None:
        counts = self._in_cells(train_df).groupBy("cell", self.label_column).count()
        rules = counts.groupBy("cell").agg(
            F.min_by(
                self.label_column, F.struct(-F.col("count"), self.label_column)
            ).alias("segment"),
            (F.max("count") / (F.sum("count") + 2)).alias("confidence"),
        )
        rules.write.parquet(f"{self.path}/rules")

    def predict(self, examples: DataFrame) -> DataFrame:
        rules = examples.sparkSession.read.parquet(f"{self.path}/rules")
        return (
            lookup(self._in_cells(examples), rules, "cell", "inner")
            .groupBy("entity_id", self.label_column, "split")
            .agg(
                F.max(F.struct("confidence", "segment"))["segment"].alias(
                    self.prediction_column
                )
            )
        )

    def _in_cells(self, examples: DataFrame) -> DataFrame:
        log_weight = F.log2("gross_vehicle_weight")
        binned = examples.withColumns(
            {
                "weight_class": F.floor(2 * log_weight),
                "weight_band": F.floor(8 * log_weight),
            }
        )
        keys = [
            F.to_json(F.struct(F.lit(n).alias("kind"), *names))
            for n, names in enumerate(_SEGMENT_GROUPING_SETS)
        ]
        return binned.withColumn("cell", F.explode(F.array(*keys)))

    def evaluate(self, predictions: DataFrame) -> dict[str, float]:
        is_correct = F.col(self.prediction_column) == F.col(self.label_column)
        return (
            predictions.agg(F.avg(is_correct.cast("int")).alias("accuracy"))
            .first()
            .asDict()
        )


class TankCapacityModel(NumericModel):
    """A regression tree for the fuel tank capacity.

    The target is log-transformed to limit the influence of tenfold data entry errors and keep predictions positive.
    """

    label_column, prediction_column = "known_capacity", "predicted_capacity"

    def label(self) -> Column:
        return F.when(
            F.col("fuel_tank_capacity") > 0, finite_or_null("fuel_tank_capacity")
        )

    def categories(self) -> dict[str, Column]:
        return {
            name: nullify_null_tokens(name)
            for name in ("vehicle_type", "vehicle_segment")
        }

    def numbers(self) -> dict[str, Column]:
        return _build_physical_features()

    def outcome(self) -> Column:
        return F.ln(self.label_column)

    def estimator(self) -> Estimator:
        return DecisionTreeRegressor(**_TREE_PARAMS)

    def prediction(self) -> Column:
        return F.exp("prediction")

    def evaluate(self, predictions: DataFrame) -> dict[str, float]:
        error = F.abs(F.col(self.prediction_column) - F.col(self.label_column))
        return (
            predictions.agg(F.avg(error).alias("mean_absolute_error")).first().asDict()
        )


class DeactivationRiskModel(NumericModel):
    """A logistic regression for the probability that a vehicle has been deactivated."""

    label_column, prediction_column = "deactivated", "risk"

    def label(self) -> Column:
        return F.when(
            F.col("status").isin(ACTIVATED, DEACTIVATED), F.col("status") == DEACTIVATED
        )

    def categories(self) -> dict[str, Column]:
        string_features = {
            name: nullify_null_tokens(name)
            for name in ("solution_type", "vehicle_type")
        }
        return string_features | {
            name: F.col(name) for name in ("ported_vehicle", "is_fuel_sensor")
        }

    def numbers(self) -> dict[str, Column]:
        years = {
            "created": 1970 + set_epoch("created_at") / _SECONDS_PER_YEAR,
            "built": F.col("manufacturing_year"),
        }
        features = {}
        for name, year in years.items():
            is_valid_year = year.between(1970, 2100)
            features[f"{name}_year"] = F.when(is_valid_year, year - 2020).otherwise(0)
            features[f"{name}_unknown"] = F.when(is_valid_year, 0).otherwise(1)
        return features

    def outcome(self) -> Column:
        return F.col(self.label_column).cast("double")

    def estimator(self) -> Estimator:
        return LogisticRegression(
            family="binomial", regParam=0.01, maxIter=30, tol=1e-4
        )

    def prediction(self) -> Column:
        return vector_to_array(F.col("probability"))[1]

    def evaluate(self, predictions: DataFrame) -> dict[str, float]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=self.prediction_column
        )
        return {
            "area_under_roc": evaluator.evaluate(
                predictions.withColumn("label", F.col(self.label_column).cast("int"))
            )
        }

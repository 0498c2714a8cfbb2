"""Base classes for the supervised vehicle models: train/test split, feature encoding, persistence and scoring."""

import json
import logging
from abc import ABC, abstractmethod

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.joins import lookup
from fleetloom.storage import Folder, materialized

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Every fifth vehicle is held out. Splitting by id keeps each vehicle in the same split across training runs.
HOLD_OUT_EVERY = 5

# Target encoding is smoothed as if each category had this many extra vehicles at the global mean.
_SMOOTHING_WEIGHT = 5


class VehicleModel(ABC):
    """A model that predicts one column of the vehicle table from others, persisted under ``path``."""

    label_column: str
    prediction_column: str
    prediction_type: str

    def __init__(self, path: str):
        self.path = path

    @abstractmethod
    def label(self) -> Column:
        """Return the label expression, which is null for unlabelled vehicles."""

    @abstractmethod
    def categories(self) -> dict[str, Column]:
        """Return the categorical features, which may be null."""

    @abstractmethod
    def numbers(self) -> dict[str, Column]:
        """Return the numeric features, which must be finite for every vehicle."""

    @abstractmethod
    def fit(self, train_df: DataFrame) -> None:
        """Fit the model on a non-empty training set and save it under ``path``."""

    @abstractmethod
    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the prediction column using the saved model."""

    @abstractmethod
    def evaluate(self, predictions: DataFrame) -> dict[str, float]:
        """Compute evaluation metrics on a non-empty test set."""

    def train(self, vehicles: DataFrame) -> dict[str, float]:
        """Fit on the training split, save the model to a new folder, and return split sizes and test metrics."""
        folder = Folder(vehicles.sparkSession, self.path)
        if not folder.is_empty():
            raise FileExistsError(
                f"{self.path} is not empty; give each training a folder of its own"
            )
        labelled = self._examples(vehicles).filter(F.isnotnull(self.label_column))
        with materialized(vehicles.sparkSession, labelled, "examples") as examples:
            split_sizes = dict(examples.groupBy("split").count().collect())
            report = {
                "train_rows": split_sizes.get(TRAIN, 0),
                "test_rows": split_sizes.get(TEST, 0),
            }
            if report["train_rows"]:
                self.fit(examples.filter(F.col("split") == TRAIN))
                if report["test_rows"]:
                    report |= self.evaluate(
                        self.predict(examples.filter(F.col("split") == TEST))
                    )
        folder.create_text("report.json", json.dumps(report))
        log.info("Trained %s: %s", type(self).__name__, report)
        return report

    def score(self, vehicles: DataFrame) -> DataFrame:
        """Return each vehicle's label, split and prediction from the saved model (null if it had no training rows)."""
        examples = self._examples(vehicles)
        if json.loads(
            Folder(vehicles.sparkSession, self.path).read_text("report.json")
        )["train_rows"]:
            predictions = self.predict(examples)
        else:
            predictions = examples.withColumn(
                self.prediction_column, F.lit(None).cast(self.prediction_type)
            )
        return predictions.select(
            "entity_id", self.label_column, "split", self.prediction_column
        )

    def _examples(self, vehicles: DataFrame) -> DataFrame:
        is_holdout = F.pmod("entity_id", F.lit(HOLD_OUT_EVERY)) == 0
        split = (
            F.when(self.label().isNull(), UNLABELLED)
            .when(is_holdout, TEST)
            .otherwise(TRAIN)
        )
        return vehicles.select(
            "entity_id",
            self.label().alias(self.label_column),
            split.alias("split"),
            *[
                F.coalesce(value.cast("string"), F.lit("null")).alias(name)
                for name, value in self.categories().items()
            ],
            *[
                value.cast("double").alias(name)
                for name, value in self.numbers().items()
            ],
        )


class NumericModel(VehicleModel):
    """A model with a numeric target, fitted by a Spark ML estimator.

    Categorical features are entered manually and have unbounded cardinality, so they are target encoded. The
    encodings are learned from the training set, stored in a table and joined. Unseen values are encoded as zero.
    """

    prediction_type = "double"

    @abstractmethod
    def outcome(self) -> Column:
        """Return the numeric training target, derived from the label column."""

    @abstractmethod
    def estimator(self) -> Estimator:
        """Return an estimator that learns ``label`` from ``features``."""

    @abstractmethod
    def prediction(self) -> Column:
        """Return the prediction expression, derived from the fitted model's output columns."""

    def fit(self, train_df: DataFrame) -> None:
        train_df = train_df.withColumn("label", self.outcome())
        [global_mean] = train_df.agg(F.avg("label")).first()
        effect = F.sum(F.col("label") - global_mean) / (
            F.count("*") + _SMOOTHING_WEIGHT
        )
        values = train_df.unpivot("label", list(self.categories()), "feature", "value")
        # Round so that Spark's floating-point summation order does not affect how a tree breaks ties.
        values.groupBy("feature", "value").agg(
            F.round(effect, 9).alias("effect")
        ).write.parquet(f"{self.path}/effects")
        feature_columns = [
            *[f"{name}_effect" for name in self.categories()],
            *self.numbers(),
        ]
        stages = [
            VectorAssembler(inputCols=feature_columns, outputCol="features"),
            self.estimator(),
        ]
        with materialized(
            train_df.sparkSession, self._with_effects(train_df), "encoded"
        ) as encoded:
            Pipeline(stages=stages).fit(encoded).save(f"{self.path}/pipeline")

    def predict(self, examples: DataFrame) -> DataFrame:
        predictions = PipelineModel.load(f"{self.path}/pipeline").transform(
            self._with_effects(examples)
        )
        return predictions.withColumn(self.prediction_column, self.prediction())

    def _with_effects(self, examples: DataFrame) -> DataFrame:
        effects = examples.sparkSession.read.parquet(f"{self.path}/effects")
        encoded = examples
        for name in self.categories():
            encoding = (
                effects.filter(F.col("feature") == name)
                .select("value", "effect")
                .toDF(name, f"{name}_effect")
            )
            encoded = lookup(encoded, encoding, name, keys_from=examples).fillna(
                {f"{name}_effect": 0.0}
            )
        return encoded

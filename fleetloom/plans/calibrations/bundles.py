"""Mine association rules for sensor data types that are configured together."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.nulls import is_null_like
from fleetloom.storage import materialize


def mine_association_rules(
    calibrations: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return rules where calibrations with the ``antecedent`` data types tend to also have the ``consequent``."""
    entries = F.filter(
        F.split("available_data_types", ","), lambda entry: ~is_null_like(entry)
    )
    data_types = F.array_distinct(
        F.transform(entries, lambda entry: F.lower(F.trim(entry)))
    )
    transactions = materialize(
        calibrations.select(data_types.alias("items")), "setups"
    ).filter(F.size("items") > 0)
    num_transactions = transactions.count()
    # FPGrowth rounds its minimum count up in floating point, so subtract half a row to absorb rounding error.
    adjusted_support = max(ceil(min_support * num_transactions) - 0.5, 0) / max(
        num_transactions, 1
    )
    itemsets = FPGrowth(minSupport=adjusted_support).fit(transactions).freqItemsets
    itemsets = materialize(
        itemsets.select(F.sort_array("items").alias("items"), "freq"), "bundles"
    )

    def get_support_counts(name: str) -> DataFrame:
        return itemsets.select(
            F.array_join("items", ",").alias(name), F.col("freq").alias(f"{name}_rows")
        )

    return (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn(
            "antecedent",
            F.array_join(F.array_remove("items", F.col("consequent")), ","),
        )
        .join(get_support_counts("antecedent"), "antecedent")
        .join(get_support_counts("consequent"), "consequent")
        .withColumn("confidence", F.col("freq") / F.col("antecedent_rows"))
        .filter(F.col("confidence") >= min_confidence)
        .select(
            "antecedent",
            "consequent",
            F.col("freq").alias("together"),
            "confidence",
            (F.col("confidence") * num_transactions / F.col("consequent_rows")).alias(
                "lift"
            ),
        )
    )

"""Sample rows for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.ordered import OrderedGroups, sum_after, sum_before


def stratified_sample(
    df: DataFrame, key: str, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / one_in)`` rows per stratum, adding ``stratum_size`` and ``weight``.

    Rows are ranked by a seeded hash of their unique ``key``, so the sample is deterministic for a given
    seed regardless of input order or partitioning.
    """
    df = df.withColumn("_lot", F.xxhash64(key, F.lit(seed)))
    ranked_df = OrderedGroups.of(df, strata, ["_lot", key]).scan(
        df, _ahead=sum_before(F.lit(1)), _behind=sum_after(F.lit(1))
    )
    stratum_size = F.col("_ahead") + 1 + F.col("_behind")
    sample_size = F.call_function("div", stratum_size + one_in - 1, F.lit(one_in))
    return (
        ranked_df.filter(F.col("_ahead") < sample_size)
        .withColumns(
            {"stratum_size": stratum_size, "weight": stratum_size / sample_size}
        )
        .drop("_lot", "_ahead", "_behind")
    )

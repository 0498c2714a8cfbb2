"""Append-only, deduplicated archives stored as plain partitioned Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetloom.functions.codes import flag_membership
from fleetloom.operators.joins import anti_join
from fleetloom.storage import Folder, append_parquet


@dataclass(frozen=True)
class Archive:
    """An archive deduplicated on ``keys``; duplicates must have the same value in the date column ``partition_by``."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    partition_by: str

    def read(self) -> DataFrame:
        if Folder(self.spark, self.path).is_empty():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def add_missing(self, df: DataFrame) -> None:
        """Append the rows whose keys are not yet archived. ``df`` must already be deduplicated.

        The call is idempotent, even after a partial write. Existing keys are read only from the date
        partitions present in ``df``.
        """
        if not Folder(self.spark, self.path).is_empty():
            epoch_day = F.unix_date(self.partition_by)
            partition_days = [
                day for [day] in df.select(epoch_day).distinct().collect()
            ]
            df = anti_join(
                df,
                self.read().filter(flag_membership(epoch_day, partition_days)),
                self.keys,
            )
        # Rebalance so that a small date partition gets one file and a large one is split across tasks.
        append_parquet(
            df.hint("rebalance", self.partition_by), self.path, self.partition_by
        )

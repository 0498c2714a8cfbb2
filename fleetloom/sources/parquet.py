"""Parquet source for stored extracts, laid out as one ``<table>.parquet`` file or folder per table."""

import re
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from fleetloom.functions.logic import quoted
from fleetloom.storage import Folder

_SUFFIX = ".parquet"


@dataclass(frozen=True)
class ParquetFolder:
    """A source with the same read interface as ``Database``. ``split_by`` is ignored, as Spark splits files itself."""

    path: str

    is_live: ClassVar[bool] = False

    def location(self, table: str) -> str:
        return f"{self.path}/{table}{_SUFFIX}"

    def table(
        self, spark: SparkSession, name: str, split_by: str | None = None
    ) -> DataFrame:
        return spark.read.parquet(self.location(name))

    def query(
        self, spark: SparkSession, sql: str, split_by: str | None = None
    ) -> DataFrame:
        """Run Spark SQL against the folder's tables, exposing them as CTEs to avoid leaving temp views behind."""
        table_names = [
            name.removesuffix(_SUFFIX)
            for name in Folder(spark, self.path).names()
            if name.endswith(_SUFFIX)
        ]
        referenced_tables = [
            name
            for name in table_names
            if re.search(rf"\b{re.escape(name)}\b", sql, re.IGNORECASE)
        ]
        ctes = ", ".join(
            f"{quoted(name)} AS (SELECT * FROM parquet.{quoted(self.location(name))})"
            for name in referenced_tables
        )
        return spark.sql(f"WITH {ctes} SELECT * FROM (\n{sql}\n)" if ctes else sql)

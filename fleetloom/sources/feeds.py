"""Read folders of Parquet files as streams."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetloom.sources.catalog import read_extract
from fleetloom.sources.parquet import ParquetFolder
from fleetloom.sources.schemas import SCHEMAS
from fleetloom.storage import create_scratch_folder


def read_feed(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_extract(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored extract in roughly ``num_batches`` micro-batches to backfill a streaming job.

    The extract is read in place if it has enough files and the expected schema. Otherwise it is first rewritten
    and split into files, preserving row order, because a file cannot be split across micro-batches.
    """
    df = read_extract(spark, data_dir, name)
    path = ParquetFolder(data_dir).location(name)
    num_files = len(df.inputFiles())
    if num_files < num_batches or spark.read.parquet(path).dtypes != df.dtypes:
        path = f"{create_scratch_folder(spark, 'feed')}/{name}"
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        num_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_feed(spark, path, SCHEMAS[name], math.ceil(num_files / num_batches))

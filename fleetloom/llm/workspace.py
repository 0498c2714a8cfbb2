"""Materialize a job's intermediate tables to shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetloom.storage import (
    OwnFolder,
    write_bucketed_copy,
    create_scratch_folder,
    get_shared_folder,
)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = get_shared_folder(spark).new_folder(f"fleetloom-{label}")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and return a DataFrame that reads the stored copy."""
        return _write(df, self._folder.new_folder("table"))

    def store_in_buckets(self, df: DataFrame, key: str) -> DataFrame:
        """Like :meth:`store`, but bucket the copy by ``key`` so that joins on that key do not shuffle it."""
        return _write_buckets(df, key, self._folder.new_folder("table").path)


def materialize_result(df: DataFrame, label: str) -> DataFrame:
    """Materialize a result that must outlive its workspace. It is deleted when the application exits."""
    folder = get_shared_folder(df.sparkSession).new_folder(f"fleetloom-{label}")
    folder.remove_at_exit()
    return _write(df, folder)


def materialize_bucketed_result(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like :func:`materialize_result`, but bucket the copy by ``key`` so that joins on that key do not shuffle it."""
    return _write_buckets(df, key, create_scratch_folder(df.sparkSession, label))


def _write_buckets(df: DataFrame, key: str, path: str) -> DataFrame:
    with _enable_shuffle_cleanup(df.sparkSession):
        return write_bucketed_copy(df, key, path, compression="zstd")


def _write(df: DataFrame, folder: OwnFolder) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder.path}/rows"
    with _enable_shuffle_cleanup(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup.

    A materialized table's shuffle files are never reread, but Spark would keep them until garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)

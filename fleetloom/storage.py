"""Utilities for managing folders and materializing DataFrames on the cluster's shared file system.

Intermediate results are written to storage rather than cached so that they survive executor loss.
"""

import re
import secrets
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from fleetloom.errors import ConfigError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._to_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._location, name))

    def names(self) -> Iterator[str]:
        """Yield entry names, skipping hidden entries as Spark does. Yield nothing if the folder does not exist."""
        if self._files.exists(self._location):
            names = (
                entry.getPath().getName()
                for entry in self._files.listStatus(self._location)
            )
            yield from (name for name in names if not name.startswith(("_", ".")))

    def is_empty(self) -> bool:
        return not any(self.names())

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        return self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a small file atomically. Return ``False`` if it already exists."""
        temp_path = self._to_path(self._location, f"_{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(
            temp_path, self._to_path(self._location, name)
        )

    def new_folder(self, label: str) -> "OwnFolder":
        """Create a uniquely named subfolder prefixed with ``label``."""
        return OwnFolder(self._spark, self.path, label)


class OwnFolder(Folder):
    """A folder created by the current run. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._location)

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the shared folder configured for intermediate results.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetloom-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, label: str = "scratch") -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    folder = get_shared_folder(spark).new_folder(f"fleetloom-{label}")
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame, label: str = "rows") -> DataFrame:
    """Compute ``df`` once and return a stored copy with size statistics and truncated lineage."""
    return _write_and_read_back(
        df.sparkSession, df, create_scratch_folder(df.sparkSession, label)
    )


@contextmanager
def materialized(
    spark: SparkSession, df: DataFrame, label: str = "rows"
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy when the context exits. Intended for loops and streams."""
    folder = get_shared_folder(spark).new_folder(f"fleetloom-{label}")
    try:
        yield _write_and_read_back(spark, df, folder.path)
    finally:
        folder.remove()


@contextmanager
def materialized_apart(
    spark: SparkSession, df: DataFrame, condition: Column, label: str = "rows"
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Like :func:`materialized`, but partition by ``condition`` to read matching and remaining rows separately."""
    folder = get_shared_folder(spark).new_folder(f"fleetloom-{label}")
    try:
        flagged_df = df.withColumn("_meets", condition.eqNullSafe(True))
        flagged_df.write.parquet(f"{folder.path}/rows", partitionBy="_meets")
        stored_df = spark.read.schema(flagged_df.schema).parquet(f"{folder.path}/rows")
        yield stored_df.filter("_meets").drop("_meets"), stored_df.filter(
            "NOT _meets"
        ).drop("_meets")
    finally:
        folder.remove()


def write_bucketed_copy(
    df: DataFrame, key: str, folder: str, **options: str
) -> DataFrame:
    """Write ``df`` to a new ``folder`` with one bucket per shuffle partition, so joins on ``key`` do not shuffle it.

    Spark only reads bucketing metadata from the catalog, so an external table is registered and then
    immediately dropped, which leaves the data files in place.
    """
    spark = df.sparkSession
    table_name = f"fleetloom_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name, "parquet", path=f"{Folder(spark, folder).uri}/rows", **options
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def append_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append ``df`` to a plain Parquet folder."""
    # Writers with the same attempt ID share a staging folder and would commit files left by a killed writer.
    write_options = {
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**31 - 1)
    }
    df.write.options(**write_options).parquet(path, "append", partition_by)


def _write_and_read_back(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")

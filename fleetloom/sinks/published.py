"""A versioned Parquet table with atomic commits.

Spark's overwrite mode clears a directory before writing, so a failed job loses the existing data. Instead, each
load is written to a new directory under ``loads/`` and becomes visible once a manifest in ``versions/`` lists it.
Files are never modified in place. A table supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetloom.errors import SinkError
from fleetloom.functions.codes import flag_membership
from fleetloom.functions.logic import all_of
from fleetloom.operators.columns import select_contract, union_all
from fleetloom.operators.ranges import cluster_by_key
from fleetloom.storage import Folder, OwnFolder

# Tiered compaction merges this many appends or upserts from one tier into a single load in the next.
# This keeps reads cheap while limiting write amplification.
MAX_INCREMENTS = 8

_VERSION_FILE = "{:012}.json"


@dataclass(frozen=True)
class _Load:
    """A data directory. ``hides`` specifies what it supersedes in earlier loads: "nothing", "partition" or "keys"."""

    folder: str
    hides: str = "nothing"
    partition: int | str | None = None
    lists_keys: bool = False
    times_merged: int = 0


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    loads: tuple[_Load, ...] = ()
    partition_by: str | None = None
    keys: Sequence[str] = ()
    batch: str | None = None


class PublishedTable:
    """A versioned table at ``path``. The first load creates it and fixes its schema until the table is replaced.

    Set ``order_by`` to sort rows by that column on write, enabling min/max data skipping on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self.order_by: str | None = None
        self._written: dict[str, OwnFolder] = {}
        self._versions = Folder(spark, f"{path}/versions")
        self._loads = Folder(spark, f"{path}/loads")

    def exists(self) -> bool:
        return self._has_version(1)

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        version = self._current()
        return self._visible_rows(version, version.loads)

    def count(self) -> int:
        return self.read().count()

    def replace(
        self, df: DataFrame, partition_by: str | None = None, batch: str | None = None
    ) -> None:
        """Overwrite the table. With ``partition_by``, each partition can be read or replaced independently."""
        version = _Version(
            self._last_number(), df.schema.jsonValue(), partition_by=partition_by
        )
        self._publish(version, [self._write(version, df)], batch)

    def replace_partition(self, df: DataFrame, value: int | str | None) -> None:
        """Overwrite one partition without rewriting the files of other partitions."""
        version = self._current()
        if version.partition_by is None:
            raise SinkError(f"{self.path} is not partitioned")
        in_partition = F.col(version.partition_by).eqNullSafe(value)
        validated_df = df.filter(
            F.when(in_partition, True).otherwise(
                F.raise_error(f"Row outside partition {value}")
            )
        )
        load = replace(
            self._write(version, validated_df), hides="partition", partition=value
        )
        retained_loads = [
            existing
            for existing in version.loads
            if (existing.hides, existing.partition) != ("partition", value)
        ]
        self._publish(version, [*retained_loads, load])

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        if not self.exists():
            self.replace(df, batch=batch)
            return
        version = self._current()
        self._publish(
            version, [*self._merged_loads(version), self._write(version, df)], batch
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        touched: DataFrame | None = None,
        batch: str | None = None,
    ) -> None:
        """Replace all rows for the affected keys. Only the new rows are written, regardless of table size.

        ``touched`` lists the affected keys and must include every key in ``df``; a listed key with no rows
        in ``df`` is deleted. It defaults to the keys in ``df``.
        """
        if not self.exists():
            self.replace(df, batch=batch)
            return
        version = self._current()
        if version.keys and list(version.keys) != list(keys):
            raise SinkError(f"{self.path} is keyed by {', '.join(version.keys)}")
        version = replace(version, keys=keys)
        load = replace(self._write(version, df, touched), hides="keys")
        self._publish(version, [*self._merged_loads(version), load], batch)

    def has_batch(self, batch: str) -> bool:
        """Return whether ``batch`` is the last committed batch ID, so a replayed micro-batch can be skipped."""
        return self.exists() and self._current().batch == batch

    def compact(self) -> None:
        """Rewrite the table as a single load, so that reading it is a plain scan."""
        version = self._current()
        if len(version.loads) > 1:
            df = self._visible_rows(version, version.loads)
            self._publish(
                version,
                [
                    self._write(
                        version,
                        cluster_by_key(df, self.order_by) if self.order_by else df,
                    )
                ],
            )

    def unused_folders(self) -> list[str]:
        """List load directories that the current version does not reference: superseded, orphaned or in progress.

        Only delete those older than your longest-running job, as a reader or writer may still be using them.
        """
        referenced_folders = {load.folder for load in self._current().loads}
        return [
            f"{self._loads.path}/{name}"
            for name in self._loads.names()
            if name not in referenced_folders
        ]

    def erase_own_unused(self) -> None:
        """Delete superseded loads written by this instance, even if a reader still references them."""
        for path in self._written.keys() & self.unused_folders():
            self._written.pop(path).remove()

    def _has_version(self, number: int) -> bool:
        return self._versions.has(_VERSION_FILE.format(number))

    def _last_number(self) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so there is no need to list the thousands of manifests a stream creates.
        """
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda number: not self._has_version(number),
        )

    def _current(self) -> _Version:
        if not (number := self._last_number()):
            raise SinkError(f"No table has been published at {self.path}")
        manifest = json.loads(self._versions.read_text(_VERSION_FILE.format(number)))
        return _Version(
            **{**manifest, "loads": tuple(_Load(**load) for load in manifest["loads"])}
        )

    def _publish(
        self, base_version: _Version, loads: Sequence[_Load], batch: str | None = None
    ) -> None:
        version = replace(
            base_version,
            number=base_version.number + 1,
            loads=tuple(loads),
            batch=batch or base_version.batch,
        )
        if not self._versions.create_text(
            _VERSION_FILE.format(version.number), json.dumps(asdict(version))
        ):
            raise SinkError(f"Another writer changed {self.path} during this load")

    def _write(
        self, version: _Version, df: DataFrame, touched: DataFrame | None = None
    ) -> _Load:
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(version.schema)
        }
        if mismatched_columns := {
            name for name, _ in expected_types.items() ^ set(df.dtypes)
        }:
            raise SinkError(
                f"Columns do not match those of {self.path}: {', '.join(sorted(mismatched_columns))}"
            )
        df = df.sortWithinPartitions(self.order_by) if self.order_by else df
        folder = self._loads.new_folder("load")
        try:
            df.write.parquet(f"{folder.path}/rows", partitionBy=version.partition_by)
            if touched is not None:
                touched.select(*version.keys).write.parquet(f"{folder.path}/keys")
        except Exception:
            folder.remove()
            raise
        self._written[folder.path] = folder
        return _Load(folder.name, lists_keys=touched is not None)

    def _merged_loads(self, version: _Version) -> list[_Load]:
        """Compact full tiers of incremental loads and return the resulting loads. The base load is never rewritten."""
        loads = list(version.loads)
        while len(loads) > MAX_INCREMENTS:
            candidates = loads[-MAX_INCREMENTS:]
            if any(
                load.hides == "partition"
                or load.times_merged != candidates[0].times_merged
                for load in candidates
            ):
                break
            delete_key_dfs = [
                self._hidden_keys(version, load)
                for load in candidates
                if load.hides == "keys"
            ]
            touched = union_all(delete_key_dfs).distinct() if delete_key_dfs else None
            merged = self._write(
                version, self._visible_rows(version, candidates), touched
            )
            merged = replace(
                merged,
                hides="keys" if delete_key_dfs else "nothing",
                times_merged=candidates[0].times_merged + 1,
            )
            loads[-MAX_INCREMENTS:] = [merged]
        return loads

    def _visible_rows(self, version: _Version, loads: Sequence[_Load]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        load_dfs, delete_key_dfs = [], []
        for load_index, load in enumerate(loads):
            df = self._read(load, "rows", schema).withColumn("_load", F.lit(load_index))
            if replaced_partitions := [
                later.partition
                for later in loads[load_index + 1 :]
                if later.hides == "partition"
            ]:
                df = df.filter(
                    ~flag_membership(version.partition_by, replaced_partitions)
                )
            load_dfs.append(df)
            if load.hides == "keys":
                keys = self._hidden_keys(version, load).toDF(
                    *[f"_{key}" for key in version.keys]
                )
                delete_key_dfs.append(keys.withColumn("_hidden_by", F.lit(load_index)))
        df = union_all(load_dfs)
        if delete_key_dfs:
            keys_match = all_of(
                F.col(key).eqNullSafe(F.col(f"_{key}")) for key in version.keys
            )
            df = df.join(
                union_all(delete_key_dfs),
                keys_match & (F.col("_load") < F.col("_hidden_by")),
                "left_anti",
            )
        return select_contract(df.drop("_load"), schema.names)

    def _hidden_keys(self, version: _Version, load: _Load) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        return self._read(load, "keys" if load.lists_keys else "rows", schema).select(
            *version.keys
        )

    def _read(self, load: _Load, subdir: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self._loads.path}/{load.folder}/{subdir}"
        )

"""Apply the change feed to the vehicle table. The highest ``change_id`` (log position) always takes precedence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.functions.logic import matching_condition_names
from fleetloom.operators.joins import prefilter_by_keys, anti_join
from fleetloom.operators.ranking import latest_per_key
from fleetloom.sinks.published import PublishedTable

_CDC_METADATA_COLUMNS = ("change_id", "op")


def is_delete() -> Column:
    return F.col("op").eqNullSafe("delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the change with the highest ``change_id`` for each vehicle."""
    return latest_per_key(changes, ["entity_id"], [F.desc("change_id")])


def apply_changes(vehicles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the vehicle table with all changes applied."""
    upserts = get_latest_changes(changes).filter(~is_delete()).select(*vehicles.columns)
    return anti_join(vehicles, changes, ["entity_id"]).unionByName(upserts)


def diff_after_changes(vehicles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the vehicles that the changes add, remove or modify, with the names of the changed columns.

    ``updated_at`` is not compared because it changes on every save, including no-op updates.
    """
    compared_columns = sorted(set(vehicles.columns) - {"entity_id", "updated_at"})
    before = prefilter_by_keys(vehicles, changes, ["entity_id"]).select(
        "entity_id", F.struct(*compared_columns).alias("before")
    )
    changed_columns = matching_condition_names(
        {
            name: ~F.col(name).eqNullSafe(F.col("before")[name])
            for name in compared_columns
        }
    )
    exists_before = F.isnotnull("before")
    exists_after = ~is_delete()
    change_type = (
        F.when(~exists_before & exists_after, "added")
        .when(exists_before & ~exists_after, "removed")
        .when(F.col("changed_columns") != "", "changed")
    )
    return (
        get_latest_changes(changes)
        .join(before, "entity_id", "left")
        .withColumn(
            "changed_columns", F.when(exists_before & exists_after, changed_columns)
        )
        .select("entity_id", change_type.alias("kind"), "changed_columns")
        .filter(F.isnotnull("kind"))
    )


class VehicleStore:
    """A stored vehicle table with idempotent, order-independent merges.

    Each row stores the ``change_id`` that wrote it, and deleted vehicles are kept as tombstones, so that a
    late-arriving older change cannot overwrite newer data or restore a deleted row.
    """

    def __init__(self, table: PublishedTable):
        self.table = table

    def reset(self, vehicles: DataFrame) -> None:
        null_cdc_metadata = {
            "change_id": F.lit(None).cast("long"),
            "op": F.lit(None).cast("string"),
        }
        self.table.replace(vehicles.withColumns(null_cdc_metadata))

    def merge(self, changes: DataFrame, compact: bool = False) -> None:
        """Apply one batch atomically, reading only ``entity_id`` and ``change_id`` of previously changed rows.

        With ``compact`` the whole table is rewritten in the same step, so that reading it is a plain scan again.
        """
        target = self.table.read()
        applied_change_ids = target.filter(F.isnotnull("change_id")).select(
            "entity_id", F.col("change_id").alias("applied")
        )
        newer_changes = (
            get_latest_changes(changes)
            .join(applied_change_ids, "entity_id", "left")
            .filter(F.isnull("applied") | (F.col("change_id") > F.col("applied")))
            .select(*target.columns)
        )
        if compact:
            self.table.replace(
                anti_join(target, newer_changes, ["entity_id"]).unionByName(
                    newer_changes
                )
            )
        else:
            self.table.upsert(newer_changes, ["entity_id"])

    def merge_backlog(self, changes: DataFrame, batches: int) -> None:
        """Merge a feed in delivery order, in up to ``batches`` similarly sized batches, compacting on the last."""
        delivery_epoch = F.unix_seconds("extracted_at")
        probabilities = [n / batches for n in range(1, batches)]
        cutoffs = sorted(
            set(
                changes.select(delivery_epoch.alias("at")).approxQuantile(
                    "at", probabilities, 0.01
                )
            )
        )
        for cutoff in map(int, cutoffs):
            in_batch = F.col("extracted_at") <= F.timestamp_seconds(F.lit(cutoff))
            self.merge(changes.filter(in_batch))
            changes = changes.filter(~in_batch)
        self.merge(changes, compact=True)

    def read(self) -> DataFrame:
        return self.table.read().filter(~is_delete()).drop(*_CDC_METADATA_COLUMNS)

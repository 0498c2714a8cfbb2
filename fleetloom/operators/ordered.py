"""Skew-aware running aggregates and lag/lead values for groups of any size.

A window function processes each group in a single task. Here the few groups that are too large for that
are range-partitioned into slices by sort order. A regular window runs within each slice, a second window
over one summary row per slice computes the carry-over from the other slices, and the results are combined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.functions.logic import ColumnOrName, all_of, as_column
from fleetloom.operators.ranking import sortable_keys
from fleetloom.operators.skew import is_hot_key, find_hot_key_labels, num_salt_buckets
from fleetloom.storage import materialize

# Maximum number of slice summaries to broadcast. Above this, a shuffle join is used.
MAX_BROADCAST_SLICES = 100_000

_INFINITY = float("inf")


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the rows of a group that come strictly before, or strictly after, each row.

    Attributes:
        fold: The aggregate as a window function, applied to the rows in sort order.
        summarize: The equivalent aggregate over a whole unsorted slice, given the value and each row's sort key.
        combine: Merges the result from a row's own slice with the carry-over from the other slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column, keys: Sequence[ColumnOrName], order_by: Sequence[str]
    ) -> Column:
        # Reverse the sort to look ahead: Spark evaluates UNBOUNDED FOLLOWING frames in quadratic time.
        ordering = map(F.desc if self.looks_ahead else F.asc, order_by)
        window = (
            Window.partitionBy(*keys)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.fold(value).over(window)


def sum_before(value: ColumnOrName) -> WindowAggregate:
    """Sum over the preceding rows; 0 if there are none."""
    return WindowAggregate(
        as_column(value),
        fold=F.sum,
        summarize=lambda column, _sort_key: F.sum(column),
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def sum_after(value: ColumnOrName) -> WindowAggregate:
    """Sum over the following rows; 0 if there are none."""
    return replace(sum_before(value), looks_ahead=True)


def max_before(value: ColumnOrName) -> WindowAggregate:
    """Maximum over the preceding rows."""
    return WindowAggregate(
        as_column(value), F.max, lambda column, _sort_key: F.max(column), F.greatest
    )


def min_after(value: ColumnOrName) -> WindowAggregate:
    """Minimum over the following rows."""
    return WindowAggregate(
        as_column(value),
        F.min,
        lambda column, _sort_key: F.min(column),
        F.least,
        looks_ahead=True,
    )


def previous(value: ColumnOrName) -> WindowAggregate:
    """Last non-null value in the preceding rows."""
    return _nearest_non_null(value, F.max_by, looks_ahead=False)


def following(value: ColumnOrName) -> WindowAggregate:
    """First non-null value in the following rows."""
    return _nearest_non_null(value, F.min_by, looks_ahead=True)


def _nearest_non_null(
    value: ColumnOrName,
    select_by: Callable[[Column, Column], Column],
    looks_ahead: bool,
) -> WindowAggregate:
    return WindowAggregate(
        as_column(value),
        fold=lambda column: F.last(column, ignorenulls=True),
        summarize=lambda column, sort_key: select_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        combine=F.coalesce,
        looks_ahead=looks_ahead,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Partition keys and sort order for a window, plus the slice boundaries used to split hot groups.

    ``order`` is ascending with nulls first and must be unique within a group; aggregate ties beforehand.
    Slices are ranges of its first column, which must be numeric or a timestamp.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: tuple = ()
    cuts: tuple[float, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Detect hot keys and compute slice boundaries from ``df``.

        ``df`` can be any cheaper DataFrame with a similar distribution of the keys and the first sort column.
        With no keys, the whole DataFrame is one group.
        """
        groups = cls(
            tuple(keys),
            tuple(order_by),
            tuple(find_hot_key_labels(df, keys)) if keys else (),
        )
        if keys and not groups.hot:
            return groups
        num_slices = num_salt_buckets(df.sparkSession)
        positions = df.filter(groups._is_hot(df)).select(
            groups._position().alias("position")
        )
        splits = positions.approxQuantile(
            "position",
            [i / num_slices for i in range(1, num_slices)],
            0.25 / num_slices,
        )
        return replace(
            groups,
            cuts=tuple(sorted({split for split in splits if abs(split) < _INFINITY})),
        )

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df``, such as the output of another scan, if a scan would compute it twice."""
        return materialize(df, "scanned") if self.cuts else df

    def scan(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate."""
        keys = sortable_keys(df, self.keys)
        if not self.cuts:
            exprs = {
                name: agg.over(agg.value, keys, self.order)
                for name, agg in aggregates.items()
            }
            return df.withColumns(
                {
                    name: aggregates[name].combine(value, F.lit(None))
                    for name, value in exprs.items()
                }
            )
        sliced = self._with_slices(df)
        local_exprs = {
            name: agg.over(agg.value, [*keys, "_slice"], self.order)
            for name, agg in aggregates.items()
        }
        carry = self._inheritance(sliced, aggregates)
        same_slice = all_of(
            F.col(name).eqNullSafe(F.col(f"_far_{name}"))
            for name in (*self.keys, "_slice")
        )
        combined = {
            name: agg.combine(F.col(name), F.col(f"_far_{name}"))
            for name, agg in aggregates.items()
        }
        return (
            sliced.withColumns(local_exprs)
            .join(carry, same_slice, "left")
            .withColumns(combined)
            .drop("_slice", *carry.columns)
        )

    def _inheritance(
        self, sliced: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Compute each aggregate's carry-over for every slice of a hot group. Columns are prefixed with ``_far_``."""
        sort_key = F.struct(*self.order)
        carry = (
            sliced.filter(self._is_hot(sliced))
            .groupBy(*self.keys, "_slice")
            .agg(
                *[
                    agg.summarize(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
            .withColumns(
                {
                    name: agg.over(F.col(name), self.keys, ["_slice"])
                    for name, agg in aggregates.items()
                }
            )
        )
        carry = carry.toDF(*[f"_far_{name}" for name in carry.columns])
        max_slices = max(len(self.hot), 1) * (len(self.cuts) + 1)
        return F.broadcast(carry) if max_slices <= MAX_BROADCAST_SLICES else carry

    def _with_slices(self, df: DataFrame) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[-_INFINITY, *self.cuts, _INFINITY],
            inputCol="_position",
            outputCol="_cut",
            handleInvalid="keep",
        )
        bucketized = bucketizer.transform(df.withColumn("_position", self._position()))
        slice_id = F.when(self._is_hot(df), F.col("_cut").cast("int")).otherwise(0)
        return bucketized.withColumn("_slice", slice_id).drop("_position", "_cut")

    def _is_hot(self, df: DataFrame) -> Column:
        return is_hot_key(df, self.keys, self.hot) if self.keys else F.lit(True)

    def _position(self) -> Column:
        return F.coalesce(F.col(self.order[0]).cast("double"), F.lit(-_INFINITY))

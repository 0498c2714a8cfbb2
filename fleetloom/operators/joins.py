"""Equi-joins that handle key skew on either side.

No broadcast hints are used. A right side within the session's broadcast threshold is left to Spark.
Otherwise hot keys are detected and salted: their rows on the skewed side are distributed across many
tasks, and the few matching rows on the other side are replicated to each of those tasks.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetloom.concurrency import together
from fleetloom.functions.logic import all_of, quoted
from fleetloom.operators.columns import rename_columns
from fleetloom.operators.skew import (
    PLAIN_TYPES,
    is_hot_key,
    find_hot_key_labels,
    inputs_fit_broadcast,
    num_salt_buckets,
    will_be_broadcast,
)


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: str | Sequence[str],
    right_on: str | Sequence[str],
    how: str = "left",
    suffix: str = "_right",
    null_keys_match: bool = True,
    *,
    right_is_unique: bool = False,
    keys_from: DataFrame | None = None,
    hot_keys: Sequence | None = None,
    right_hot_keys: Sequence | None = None,
) -> DataFrame:
    """Add the columns of ``right`` to ``left`` with a skew-aware join.

    On a name collision, the left column keeps its name and the right column gets ``suffix``. A join key with
    the same name on both sides appears once. Duplicate keys multiply rows.

    Args:
        how: "left" or "inner".
        null_keys_match: Whether to compare join keys with null-safe equality.
        right_is_unique: Assume that ``right`` has unique join keys and skip hot key detection on it.
        keys_from: A DataFrame that is cheaper to scan than ``left`` and contains all its join keys under the
            same column names, such as the base table that ``left`` was derived from.
        hot_keys, right_hot_keys: Precomputed ``find_hot_key_labels`` results for each side, if available.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    key_map = dict(zip(_as_list(right_on), _as_list(left_on), strict=True))
    left_names = {name.lower() for name in left.columns}
    shared_keys = {
        right_key: f"_key_{right_key}"
        for right_key, left_key in key_map.items()
        if right_key.lower() == left_key.lower()
    }
    renames = {
        name: name + suffix for name in right.columns if name.lower() in left_names
    } | shared_keys
    join = _Join(
        list(key_map.values()),
        [renames.get(name, name) for name in key_map],
        how,
        null_keys_match,
    )
    left_keys = left if keys_from is None else keys_from
    right_hot_keys = () if right_is_unique else right_hot_keys
    joined = join.run(
        left, rename_columns(right, renames), left_keys, hot_keys, right_hot_keys
    )
    return joined.drop(*shared_keys.values()) if shared_keys else joined


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_keys_match: bool = False,
    *,
    suffix: str = "_right",
    keys_from: DataFrame | None = None,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Join ``left`` to a lookup table that has at most one row for each value of ``on``."""
    return enrich(
        left,
        right,
        on,
        on,
        how,
        suffix,
        null_keys_match,
        right_is_unique=True,
        keys_from=keys_from,
        hot_keys=hot_keys,
    )


def replace_with_label(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    *,
    keys_from: DataFrame | None = None,
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Replace the ids in ``column`` using ``labels``, an (id, label) table with unique ids. Unknown ids become null."""
    joined = lookup(
        df,
        labels.toDF(column, "_label"),
        column,
        keys_from=keys_from,
        hot_keys=hot_keys,
    )
    return joined.withColumn(column, F.col("_label")).drop("_label")


def semi_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence | None = None,
) -> DataFrame:
    """Return the rows whose key exists in ``other`` (null-safe). Pass empty ``hot_keys`` to skip hot key detection."""
    other_keys = _distinct_keys(other, keys)
    return _Join(list(keys), other_keys.columns, "left_semi", True).run(
        df, other_keys, df, hot_keys, hot_right=()
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (null-safe). Intended for a ``df`` with unique keys."""
    other_keys = _distinct_keys(other, keys)
    return _Join(list(keys), other_keys.columns, "left_anti", True).plain(
        df, other_keys
    )


def prefilter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows of a large ``df`` that have no match in ``other``, if ``other`` is small enough to avoid a shuffle.

    Spark cannot broadcast the preserved side of an outer join, but it can broadcast that side's keys.
    """
    return (
        semi_join(df, other, keys)
        if inputs_fit_broadcast(other) and not inputs_fit_broadcast(df)
        else df
    )


def with_row_number(df: DataFrame) -> DataFrame:
    """Lead with a ``row_no``, by which identical rows stay evenly salted through several joins in a row.

    Sorting first gives each row the same number when a lost task is run again.
    """
    return df.sortWithinPartitions(*df.columns).select(
        F.monotonically_increasing_id().alias("row_no"), "*"
    )


def with_shared_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: Sequence
) -> DataFrame:
    """Add a salt column for ``hot_keys`` that consecutive joins on ``keys`` reuse, so they share one shuffle."""
    return (
        df.withColumn(
            _shared_salt_name(keys, hot_keys), _assign_salt(df, list(keys), hot_keys)
        )
        if hot_keys
        else df
    )


@dataclass(frozen=True)
class _Join:
    """An equi-join of two DataFrames with disjoint column names."""

    left_on: list[str]
    right_on: list[str]
    how: str
    null_keys_match: bool

    def plain(
        self, left: DataFrame, right: DataFrame, *extra_conditions: Column
    ) -> DataFrame:
        equal = F.equal_null if self.null_keys_match else operator.eq
        key_conditions = map(equal, map(F.col, self.left_on), map(F.col, self.right_on))
        return left.join(right, all_of([*key_conditions, *extra_conditions]), self.how)

    def run(
        self,
        left: DataFrame,
        right: DataFrame,
        left_keys: DataFrame,
        hot_left: Sequence | None,
        hot_right: Sequence | None,
    ) -> DataFrame:
        """Run the join, salting where needed. Hot keys are detected for any side where they are passed as None."""
        if _column_types(left_keys, self.left_on) != _column_types(
            right, self.right_on
        ):
            return self._run_on_common_types(left, right, left_keys)
        if (
            inputs_fit_broadcast(left_keys) and inputs_fit_broadcast(right)
        ) or will_be_broadcast(right):
            return self.plain(left, right)
        if not self.null_keys_match:
            right = right.filter(all_of(map(F.isnotnull, self.right_on)))
        right = prefilter_by_keys(
            right, left_keys.select(*self.left_on).toDF(*self.right_on), self.right_on
        )
        hot_keys_by_side = together(
            left.sparkSession,
            lambda: (
                find_hot_key_labels(left_keys, self.left_on)
                if hot_left is None
                else hot_left
            ),
            lambda: (
                find_hot_key_labels(right, self.right_on)
                if hot_right is None
                else hot_right
            ),
        )
        return self._salted(left, right, *hot_keys_by_side)

    def _run_on_common_types(
        self, left: DataFrame, right: DataFrame, left_keys: DataFrame
    ) -> DataFrame:
        """Join on copies of the keys cast to a common type, since hot key labels only match for identical types."""
        common_schema = (
            left.select(*self.left_on).union(right.select(*self.right_on)).schema
        )

        def cast_keys(side: str, keys: list[str]) -> dict[str, Column]:
            return {
                f"_{side}_key_{i}": F.col(key).cast(common_schema[i].dataType)
                for i, key in enumerate(keys)
            }

        left_casts = cast_keys("left", self.left_on)
        right_casts = cast_keys("right", self.right_on)
        join = replace(self, left_on=list(left_casts), right_on=list(right_casts))
        joined = join.run(
            left.withColumns(left_casts),
            right.withColumns(right_casts),
            left_keys.withColumns(left_casts),
            None,
            None,
        )
        return joined.drop(*left_casts, *right_casts)

    def _salted(
        self, left: DataFrame, right: DataFrame, hot_left: Sequence, hot_right: Sequence
    ) -> DataFrame:
        salt_conditions = []
        needs_markers = bool(hot_right) and self.how == "left"
        if hot_right:
            left = left.withColumn(
                "_left_copy", _explode_salts(left, self.left_on, hot_right)
            )
            salted = right.withColumn(
                "_right_salt", _assign_salt(right, self.right_on, hot_right)
            )
            right = self._with_key_marks(salted, hot_right) if needs_markers else salted
            salt_conditions.append(F.col("_left_copy") == F.col("_right_salt"))
        if hot_left:
            salt_col = _shared_salt_name(self.left_on, hot_left)
            if salt_col not in left.columns:
                left = left.withColumn(
                    "_left_salt", _assign_salt(left, self.left_on, hot_left)
                )
                salt_col = "_left_salt"
            right = right.withColumn(
                "_right_copy", _explode_salts(right, self.right_on, hot_left)
            )
            salt_conditions.append(F.col(salt_col) == F.col("_right_copy"))
        joined = self.plain(left, right, *salt_conditions)
        if needs_markers:
            joined = joined.filter(
                F.coalesce(~F.col("_is_mark"), F.col("_left_copy") == 0)
            )
        return joined.drop(
            "_left_salt", "_right_copy", "_right_salt", "_left_copy", "_is_mark"
        )

    def _with_key_marks(self, right: DataFrame, hot_keys: Sequence) -> DataFrame:
        """Add a marker row with salt 0 for each salted key.

        Other replicas of a left row may land in an empty salt bucket. The marker ensures that replica 0 is
        unmatched only if the key has no match at all.
        """
        markers = (
            right.filter(is_hot_key(right, self.right_on, hot_keys))
            .select(*self.right_on)
            .distinct()
        )
        markers = markers.withColumns(
            {"_right_salt": F.lit(0), "_is_mark": F.lit(True)}
        )
        return right.withColumn("_is_mark", F.lit(False)).unionByName(
            markers, allowMissingColumns=True
        )


def _assign_salt(df: DataFrame, keys: list[str], hot_keys: Sequence) -> Column:
    """Salt hot-key rows by the hash of the first eligible non-key column, usually an id, plus the partition id.

    The partition id spreads duplicate rows. Unlike a random salt, both are deterministic across task retries.
    """
    non_key_cols = [
        field.name
        for field in df.schema
        if field.name not in keys and isinstance(field.dataType, PLAIN_TYPES)
    ]
    value_hash = F.hash(quoted(non_key_cols[0])) if non_key_cols else F.lit(0)
    salt = F.pmod(
        value_hash.cast("long") + F.spark_partition_id(),
        num_salt_buckets(df.sparkSession),
    )
    return F.when(is_hot_key(df, keys, hot_keys), salt.cast("int")).otherwise(0)


def _shared_salt_name(keys: Sequence[str], hot_keys: Sequence) -> str:
    """Derive the name of a shared salt column from the join keys and hot keys.

    This prevents a join with different hot keys from reusing the column, which would lose rows.
    """
    return (
        f"_salt_{sha256(repr((list(keys), list(hot_keys))).encode()).hexdigest()[:16]}"
    )


def _explode_salts(df: DataFrame, keys: list[str], hot_keys: Sequence) -> Column:
    max_salt = F.when(
        is_hot_key(df, keys, hot_keys), num_salt_buckets(df.sparkSession) - 1
    ).otherwise(0)
    return F.explode(F.sequence(F.lit(0), max_salt))


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(key).alias(f"_key_{key}") for key in keys]).distinct()


def _column_types(df: DataFrame, names: list[str]) -> list:
    return [df.schema[name].dataType for name in names]


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)

"""JDBC source for relational databases."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from typing import ClassVar, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Number of histogram buckets used each time an oversized key range is split. Non-integer keys get fewer
# because the only portable SQL for bucketing them is a CASE expression that lists every boundary.
_INTEGER_BARS, _OTHER_BARS = 256, 32

_Key = int | float | Decimal | date | datetime


class _KeyRange(NamedTuple):
    low: _Key
    high: _Key
    rows: int

    def bar_of(self, key: str) -> str:
        """Return a SQL expression that assigns each key in this range to a histogram bucket."""
        if isinstance(self.low, int):
            return f"{key} - MOD({key}, {(self.high - self.low) // _INTEGER_BARS + 1})"
        bounds = (
            self.low + (self.high - self.low) * i / _OTHER_BARS
            for i in range(_OTHER_BARS)
        )
        cases = " ".join(
            f"WHEN {key} <= {_to_sql_literal(bound)} THEN {i}"
            for i, bound in enumerate(bounds)
        )
        return f"CASE {cases} ELSE {_OTHER_BARS} END"


def _to_sql_literal(value: _Key) -> str:
    return f"'{value}'" if isinstance(value, date) else str(value)


@dataclass(frozen=True)
class Database:
    """A relational database accessed over JDBC.

    Attributes:
        url: JDBC URL. The driver JAR must be on Spark's classpath.
        options: Options passed to Spark and the JDBC driver, such as user, password and fetchsize.
        connections: Number of concurrent tasks used to read or write a table.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    is_live: ClassVar[bool] = True

    @property
    def properties(self) -> dict[str, str]:
        # Without a fetch size, the PostgreSQL driver buffers a task's entire result set in memory.
        return {"fetchsize": "10000", "batchsize": "10000", **self.options}

    def table(
        self, spark: SparkSession, name: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a full table, partitioned on ``split_by`` (ideally an indexed integer, date or timestamp column)."""
        unpartitioned_df = self._read(spark, name)
        if split_by is None or self.connections == 1:
            return unpartitioned_df
        key = self.quote(spark, split_by)
        bounds = [
            _to_sql_literal(bound) for bound in self._balanced_cuts(spark, name, key)
        ]
        if not bounds:
            return unpartitioned_df
        # The first and last partitions are open-ended to include rows inserted after the bounds were computed.
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        predicates = [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]
        return spark.read.jdbc(
            self.url, name, predicates=predicates, properties=self.properties
        )

    def query(
        self, spark: SparkSession, sql: str, split_by: str | None = None
    ) -> DataFrame:
        """Push a query down to the database. With ``split_by``, each task runs it for a range of that result column."""
        return self.table(spark, f"(\n{sql}\n) query_result", split_by)

    def quote(self, spark: SparkSession, column: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a ``java.sql.Connection`` for statements that do not transfer data through Spark."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()

    @contextmanager
    def edits_paused(
        self, spark: SparkSession, tables: Sequence[str]
    ) -> Iterator[None]:
        """Hold shared locks on ``tables`` until the context exits, blocking writes but allowing reads."""
        if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")):
            statements = [
                "LOCK TABLES " + ", ".join(f"{table} READ" for table in tables)
            ]
        else:
            statements = [f"LOCK TABLE {table} IN SHARE MODE" for table in tables]
        with self.connect(spark) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                yield
            finally:
                connection.rollback()

    def _read(self, spark: SparkSession, relation: str) -> DataFrame:
        return spark.read.jdbc(self.url, relation, properties=self.properties)

    def _balanced_cuts(self, spark: SparkSession, table: str, key: str) -> list[_Key]:
        """Compute partition bounds that give similar row counts, even when the key distribution is skewed."""
        [full_range] = self._ranges(
            spark,
            f"SELECT MIN({key}) AS low, MAX({key}) AS high, COUNT({key}) AS n FROM {table}",
        )
        rows_per_partition = full_range.rows / self.connections
        bounds, cumulative_rows = [], 0
        for bucket in self._refine(
            spark, table, key, full_range, rows_per_partition / 2
        ):
            if cumulative_rows and cumulative_rows >= rows_per_partition * (
                len(bounds) + 1
            ):
                bounds.append(bucket.low)
            cumulative_rows += bucket.rows
        return sorted(bounds)

    def _refine(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        key_range: _KeyRange,
        max_rows: float,
    ) -> Iterator[_KeyRange]:
        """Recursively split a range in the database until each bucket has at most ``max_rows`` rows or one key."""
        if key_range.rows <= max_rows or key_range.low == key_range.high:
            yield key_range
            return
        buckets = self._ranges(
            spark,
            f"SELECT MIN(k) AS low, MAX(k) AS high, COUNT(k) AS n FROM (SELECT {key} AS k, {key_range.bar_of(key)} AS bar "
            f"FROM {table} WHERE {key} BETWEEN {_to_sql_literal(key_range.low)} AND {_to_sql_literal(key_range.high)}) bars GROUP BY bar",
        )
        for bucket in sorted(buckets):
            yield from (
                self._refine(spark, table, key, bucket, max_rows)
                if bucket.rows < key_range.rows
                else [bucket]
            )

    def _ranges(self, spark: SparkSession, sql: str) -> list[_KeyRange]:
        return [_KeyRange(*row) for row in self.query(spark, sql).collect()]

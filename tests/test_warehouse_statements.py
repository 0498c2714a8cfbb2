"""Use a mock connection to test the SQL sent to databases that the test suite cannot start."""

import re
from contextlib import nullcontext
from dataclasses import replace
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from fleetloom.sources.database import Database

TABLE_SWAP_OPTIONS = {
    "side_table_ddl": "CREATE TABLE {side} AS {table}",
    "swap_statement": "EXCHANGE TABLES {table} AND {side}",
}


@pytest.fixture
def sent(spark, monkeypatch):
    """Record all statements sent over the connection, stripping the random suffix from staging table names."""
    statements, connection = [], Mock()

    def record_statement(statement):
        statements.append(re.sub("_[0-9a-f]{12}", "", statement))

    connection.createStatement.return_value = Mock(
        execute=record_statement, executeUpdate=record_statement
    )
    connection.commit, connection.rollback = lambda: record_statement(
        "COMMIT"
    ), lambda: record_statement("ROLLBACK")
    monkeypatch.setattr(Database, "connect", lambda *_: nullcontext(connection))
    monkeypatch.setattr(Database, "table", lambda *_: spark.range(1, 2))
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda _writer, _url, table, **_: record_statement(f"upload to {table}"),
    )
    return statements


@pytest.mark.parametrize(
    ("kind", "locks"),
    [
        ("mysql", ["LOCK TABLES a READ, b READ"]),
        ("postgresql", ["LOCK TABLE a IN SHARE MODE", "LOCK TABLE b IN SHARE MODE"]),
    ],
)
def test_edits_paused_locks_tables_in_each_dialect(spark, sent, kind, locks):
    with Database(f"jdbc:{kind}://office.example").edits_paused(spark, ["a", "b"]):
        assert sent == locks
    assert sent == [*locks, "ROLLBACK"]

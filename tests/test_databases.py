"""Test JDBC sources and targets using the embedded Derby database bundled with Spark."""

import uuid
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetloom.errors import SourceError
from fleetloom.plans.extraction.queries import PARTNER_CLIENTS, source_query_extract
from fleetloom.plans.profiles.layout import build_profile_catalog
from fleetloom.plans.profiles.queries import partner_profile
from fleetloom.plans.profiles.refresh import refresh_profile
from fleetloom.sources.catalog import SourceTable, read_extract, read_query, read_table
from fleetloom.sources.database import Database
from fleetloom.sources.schemas import STAFF_USERS
from tests.support import collect_sorted_rows, utc


@pytest.fixture
def new_database(spark, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return lambda: Database(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=4
    )


@pytest.fixture
def database(new_database):
    return new_database()


def execute(spark, database, statement):
    with database.connect(spark) as connection:
        connection.createStatement().executeUpdate(statement)


def create(database, table_name, df, rename_column=str.upper):
    df.toDF(*map(rename_column, df.columns)).coalesce(1).write.jdbc(
        database.url, table_name
    )


def to_camel_case(name):
    first, *rest = name.split("_")
    return first + "".join(map(str.capitalize, rest))


def test_partitioned_read_is_balanced_with_skewed_ids(spark, database):
    ids = [None, -(2**63), *range(-500, 500), *range(10**15, 10**15 + 1000), 2**63 - 1]
    create(database, "t", spark.createDataFrame([(n,) for n in ids], "id long"))
    df = database.table(spark, "t", split_by="ID")
    assert collect_sorted_rows(df) == [(n,) for n in ids]
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4 and max(partition_sizes) < len(ids) * 0.4


@pytest.mark.parametrize("kind", ["timestamp", "date"])
def test_partitioned_read_is_balanced_with_datetime_outlier(
    spark, database, large_inputs, kind
):
    timestamps = [
        None,
        utc("1970-01-02"),
        *(utc("2026-01-01") - timedelta(seconds=n * n * 9.5) for n in range(2000)),
    ]
    create(
        database,
        "t",
        spark.createDataFrame([(ts,) for ts in timestamps], "k timestamp").select(
            F.col("k").cast(kind)
        ),
    )
    df = database.table(spark, "t", split_by="K")
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 4
        and sum(partition_sizes) == len(timestamps)
        and max(partition_sizes) < len(timestamps) * 0.4
    )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("long", []),
        ("long", [None, 5, 5, 5]),
        ("timestamp", [None]),
        (
            "timestamp",
            [
                None,
                utc("2022-01-01"),
                utc("2024-01-01 00:00:00.000001"),
                utc("2026-01-01"),
            ],
        ),
    ],
)
def test_partitioned_read_does_not_drop_or_duplicate_rows(
    spark, database, kind, values
):
    rows = [(value,) for value in values]
    create(database, "t", spark.createDataFrame(rows, f"k {kind}"))
    assert collect_sorted_rows(database.table(spark, "t", split_by="K")) == rows


def test_query_returns_same_rows_from_database_and_extract(
    spark, database, awkward_dir
):
    create(
        database, "client_details", read_extract(spark, awkward_dir, "client_details")
    )
    assert collect_sorted_rows(
        read_query(spark, database, PARTNER_CLIENTS)
    ) == collect_sorted_rows(source_query_extract(spark, awkward_dir))
    partitioned_df = read_query(spark, database, PARTNER_CLIENTS, split_by="CLIENT_ID")
    assert partitioned_df.select(F.spark_partition_id()).distinct().count() == 4
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(
        source_query_extract(spark, awkward_dir)
    )
    with pytest.raises(SourceError, match="NICKNAME"):
        read_query(spark, database, "SELECT nickname FROM client_details")
    with pytest.raises(SourceError, match="absent"):
        read_table(spark, SourceTable(database, "absent", STAFF_USERS))


def test_database_repr_hides_credentials():
    # The password is a dummy test value.
    assert "hunter2" not in repr(
        Database("jdbc:mysql://host/db?password=hunter2", {"password": "hunter2"})
    )

"""Test reading, staging and incremental extraction of source tables."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from fleetloom.errors import MissingColumnError, SourceError
from fleetloom.plans.profiles.layout import (
    BACK_OFFICE_TABLES,
    get_required_columns,
    build_profile_catalog,
)
from fleetloom.sources.catalog import SourceTable, read_query, read_table, stage_sources
from fleetloom.sources.parquet import ParquetFolder
from tests.support import collect_sorted_rows, utc


def test_source_columns_are_resolved_and_cast_to_declared_schema(
    spark, large_inputs, tmp_path
):
    source_data = {
        "entityId": [1.0],
        "deviceId_fk": [7],
        "legacy": ["x"],
        "savedAt": [datetime(2026, 7, 1)],
        "extra": [0],
    }
    pq.write_table(pa.table(source_data), tmp_path / "t.parquet")
    schema = StructType.fromDDL(
        "entity_id long, device_id_fk string, note string, saved_at timestamp"
    )
    df = read_table(
        spark,
        SourceTable(
            ParquetFolder(str(tmp_path)), "t", schema, stored_names={"note": "legacy"}
        ),
    )
    assert df.schema == schema
    assert collect_sorted_rows(df) == [(1, "7", "x", utc("2026-07-01"))]


def test_read_table_raises_on_missing_table_or_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"flag": [0.5]}), tmp_path / "t.parquet")
    folder = ParquetFolder(str(tmp_path))
    with pytest.raises(SourceError, match="Cannot read table absent"):
        read_table(
            spark, SourceTable(folder, "absent", StructType.fromDDL("flag long"))
        )
    with pytest.raises(MissingColumnError, match="Table t lacks the columns: a, b"):
        read_table(
            spark,
            SourceTable(folder, "t", StructType.fromDDL("a long, flag long, b long")),
        )
    with pytest.raises(PySparkException, match="flag is not a whole"):
        read_table(
            spark, SourceTable(folder, "t", StructType.fromDDL("flag long"))
        ).collect()


def test_read_query_resolves_tables_by_name_without_leaking_temp_views(
    spark, awkward_dir
):
    folder = ParquetFolder(awkward_dir)
    sql = "WITH ids AS (SELECT id FROM STAFF_USERS) SELECT '{}', count(*) FROM ids JOIN device_models USING (id) -- two"
    assert collect_sorted_rows(read_query(spark, folder, sql)) == [("{}", 2)]
    assert not spark.catalog.tableExists("staff_users")
    for invalid_sql, error_pattern in [
        ("SELECT 1 FROM absent", "absent"),
        ("SELECT nickname FROM staff_users;", "nickname"),
    ]:
        with pytest.raises(SourceError, match=error_pattern):
            read_query(spark, folder, invalid_sql)


def test_staging_overwrites_previous_copies_and_excludes_contact_details(
    spark, awkward_dir, tmp_path
):
    unfiltered_sources = stage_sources(
        spark, build_profile_catalog(ParquetFolder(awkward_dir)), str(tmp_path)
    )
    partner_sources = stage_sources(
        spark,
        build_profile_catalog(ParquetFolder(awkward_dir), partner_id=7002),
        str(tmp_path),
    )
    assert partner_sources["entities"].count() == unfiltered_sources["entities"].count()
    assert collect_sorted_rows(
        partner_sources["client_details"].select("partner_login_id").distinct()
    ) == [(7002,)]
    assert not {"email", "contact_number", "pan_number", "address"} & set(
        partner_sources["client_details"].columns
    )
    assert sum(len(get_required_columns(name)) for name in BACK_OFFICE_TABLES) == 91

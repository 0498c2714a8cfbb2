"""Test that purging deletes closed accounts from storage and retains all data used by open accounts."""

import pytest

from fleetloom.errors import SinkError
from fleetloom.plans.extraction.purge import PURGED_TABLES, purge_closed_accounts
from fleetloom.sinks.published import PublishedTable
from tests.support import get_parquet_mtimes, collect_sorted_rows, build_source_df
from tests.worked_examples import rows, vehicles, with_ids

CLOSED, REOPENED = 10, 11

FLEET = {
    "client_details": with_ids(
        "login_id status reseller_login_id",
        *[
            (CLOSED, 0, None),
            (CLOSED, 0, CLOSED),
            (REOPENED, 0, CLOSED),
            (REOPENED, None, None),
            (None, 0, None),
        ],
    ),
    "entities": vehicles(
        "client_login_id sim_id sim_id2 device_unique_id_fk",
        (CLOSED, 1, 2, "own"),
        (CLOSED, 3, None, "shared"),
        (CLOSED, None, None, None),
        (REOPENED, None, 3, "shared"),
    ),
    "fuel_calibration_detail": with_ids(
        "vehicle_id client_login_id", (1, REOPENED), (4, CLOSED), (None, None)
    ),
    "sim_details": with_ids(
        "owner_login_id", (CLOSED,), (None,), (CLOSED,), (REOPENED,)
    ),
    "device_details": rows(
        "unique_device_id owner_login_id",
        ("own", CLOSED),
        ("own", CLOSED),
        (None, CLOSED),
    ),
    "vehicle_algo_details": rows("uniqueid", ("own",), ("Own",), ("shared",), (None,)),
}
EXPECTED_COUNTS = [
    ("client_details", 2, 3, 1, 1),
    ("device_details", 2, 1, 1, 0),
    ("entities", 3, 1, 0, 1),
    ("fuel_calibration_detail", 1, 2, 1, 1),
    ("sim_details", 2, 2, 1, 2),
    ("vehicle_algo_details", 1, 3, 0, 2),
]


@pytest.fixture
def tables(spark, tmp_path):
    published_tables = {
        name: PublishedTable(spark, tmp_path / name) for name in PURGED_TABLES
    }
    for name, table in published_tables.items():
        table.replace(build_source_df(spark, name, FLEET[name]).coalesce(1))
    return published_tables


def test_purge_physically_deletes_rows_and_is_idempotent(spark, tables, tmp_path):
    assert collect_sorted_rows(purge_closed_accounts(tables)) == EXPECTED_COUNTS
    for name, _, retained_count, *_ in EXPECTED_COUNTS:
        assert (
            spark.read.parquet(*map(str, get_parquet_mtimes(tables[name].path))).count()
            == retained_count
        )
    assert collect_sorted_rows(
        tables["sim_details"].read().select("id", "owner_login_id")
    ) == [(3, None), (4, REOPENED)]
    original_mtimes = get_parquet_mtimes(tmp_path)
    assert collect_sorted_rows(purge_closed_accounts(tables)) == [
        (name, 0, retained_count, 0, key_count)
        for name, _, retained_count, _, key_count in EXPECTED_COUNTS
    ]
    assert get_parquet_mtimes(tmp_path) == original_mtimes


def test_rerun_completes_interrupted_purge_and_reports_undeletable_paths(
    spark, tables, monkeypatch
):
    def raise_interrupted(_df):
        raise InterruptedError

    for name in ("sim_details", "entities", "client_details"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(tables[name], "replace", raise_interrupted)
            purge_closed_accounts(tables)
    with pytest.raises(SinkError, match="client_details/loads"):
        purge_closed_accounts(
            {name: PublishedTable(spark, table.path) for name, table in tables.items()}
        )
    assert [row[::2] for row in collect_sorted_rows(purge_closed_accounts(tables))] == [
        row[::2] for row in EXPECTED_COUNTS
    ]

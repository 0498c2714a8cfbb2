"""Tests that every exact query matches its reference SQL on the realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetloom.errors import RefreshBlockedError
from fleetloom.plans.profiles.queries import (
    profile_full_refresh,
    profile_publish_by_partner,
)
from fleetloom.plans.steps.queries import refresh_row_counts
from tests.awkward import generate_edge_case_tables
from tests.exact_queries import EXACT_QUERIES
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    session_settings,
    write_extracts,
)

DATASET_FOLDERS = {"realistic": "sf0.01", "odd": "odd"}
BLOCKED_WHEN_EMPTY = {
    profile_full_refresh,
    profile_publish_by_partner,
    refresh_row_counts,
}


@pytest.fixture(scope="module", params=["realistic", "odd", "awkward", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def comparisons(tables, request, spark, data_root, tmp_path_factory):
    """Yield a comparison future for each selected query. They run concurrently, since each uses about one core."""
    if tables == "odd" and not (data_root / "odd").is_dir():
        pytest.skip("The test data has no folder of odd tables")
    if tables in DATASET_FOLDERS:
        data_dir = str(data_root / DATASET_FOLDERS[tables])
    else:
        data_dir = write_extracts(
            tmp_path_factory.mktemp(tables),
            **(generate_edge_case_tables(1) if tables == "awkward" else {})
        )

    def compare_with_sql(query):
        assert_matches_sql(query(spark, data_dir), data_dir, EXACT_QUERIES[query])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_matches_sql"
    ]
    with session_settings(
        spark, LARGE_INPUT_SETTINGS if tables == "awkward" else {}
    ), ThreadPoolExecutor(6) as pool:
        yield {
            case["query"]: pool.submit(compare_with_sql, case["query"])
            for case in cases
            if case["tables"] == tables
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXACT_QUERIES, ids=lambda query: query.__name__)
def test_matches_sql(tables, comparisons, query):
    if tables == "empty" and query in BLOCKED_WHEN_EMPTY:
        with pytest.raises(RefreshBlockedError, match="not_empty of entities"):
            comparisons[query].result()
    else:
        comparisons[query].result()

"""Test queries against hand-computed results, independently of their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_rows, collect_sorted_rows, write_extracts
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected queries, keyed by name. They run concurrently because each uses about one core."""
    folder = tmp_path_factory.mktemp("examples")

    def run_example(name):
        query, tables, _, predicate = EXAMPLES[name]
        return collect_sorted_rows(
            query(spark, write_extracts(folder / name, **tables)).filter(predicate)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_worked_example"
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {case["name"]: pool.submit(run_example, case["name"]) for case in cases}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert_rows(results[name].result(), EXAMPLES[name].expected)

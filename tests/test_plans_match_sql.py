"""Tests that queries with exact results match their reference SQL and that all queries handle edge-case input."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyshelf.cli import QUERIES
from tests.support import to_multiset, run_sql


def _get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected query. Queries run concurrently because small ones leave most cores idle."""

    def run_query(name, folder):
        df = QUERIES[name](spark, folder)
        return df.columns, df.toArrow().to_pylist()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["small_dir", "hostile_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, data, name):
    expected_columns, expected = run_sql(
        request.getfixturevalue(data), _get_reference_sql(name)
    )
    columns, actual = results[name, data].result()
    assert columns == expected_columns
    assert to_multiset(row.values() for row in actual) == to_multiset(expected)
    if data == "hostile_dir":
        assert expected, "two empty results would prove nothing"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["hostile_dir", "empty_dir"])
def test_query_without_reference_sql_is_empty_only_for_empty_input(results, data, name):
    _, actual = results[name, data].result()
    assert bool(actual) == (data == "hostile_dir")

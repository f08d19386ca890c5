"""Compare each query with its DuckDB reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from arbortally.queries.catalog import QUERIES
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, session_settings


def _find_sql_statement(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_STATEMENTS = {name: sql for name in QUERIES if (sql := _find_sql_statement(name))}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request, spark):
    with session_settings(
        spark, LARGE_DATA_SETTINGS if request.param == "awkward_dir" else {}
    ):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, because one small query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.parent is request.node
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_matches_sql(results[name].result(), SQL_STATEMENTS[name], data_dir)

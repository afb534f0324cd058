"""Tests that each query with a SQL spec matches the result of running that spec in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adfunnel.catalog import QUERIES
from adfunnel.sql_specs import load_sql, spec_files
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for the selected tests. Small queries are dominated by planning, so run them in parallel."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name in spec_files()])
def test_query_matches_sql_spec(request, results, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_sql(load_sql(name), request.getfixturevalue(tables)),
    )


@pytest.mark.parametrize("tables", ["empty_data"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in spec_files()])
def test_query_without_sql_spec_returns_no_rows_for_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0

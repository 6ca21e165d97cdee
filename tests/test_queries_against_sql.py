"""Check each catalog query against its reference SQL, where defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from arcwalk.queries.catalog import QUERIES
from tests.compare import assert_matches_sql, connect_duckdb


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data):
    """Run the selected comparisons concurrently to save time and verify that queries can share a session."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name].run(spark, small_data),
            connect_duckdb(small_data),
            QUERIES[name].sql,
        )

    selected_queries = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()

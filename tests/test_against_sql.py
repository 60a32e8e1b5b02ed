"""Compare each query with its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_same, run_sql
from weighbridge.catalog import discover_queries, load_reference_sql

QUERIES = discover_queries()
SQL_QUERY_NAMES = [name for name, query in QUERIES.items() if load_reference_sql(query)]
NON_SQL_QUERY_NAMES = [name for name in QUERIES if name not in SQL_QUERY_NAMES]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the selected tests' queries, run concurrently because small jobs leave most cores idle."""

    def run_query(name: str, source_dir: str):
        return QUERIES[name](spark, source_dir).toArrow()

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


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(
        request.getfixturevalue(tables), load_reference_sql(QUERIES[name])
    )
    assert_same(results[name, tables].result(), expected)
    assert expected.num_rows or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", NON_SQL_QUERY_NAMES)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results[name, tables].result().num_rows == 0

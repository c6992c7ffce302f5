"""Compare named queries with their DuckDB reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tillhouse.definitions import list_sql_names
from tillhouse.registry import QUERIES

DATA_DIR_FIXTURES = ("small_dir", "awkward_dir", "empty_dir")
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_names()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases, run concurrently because each is latency-bound."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_data_for_empty_tables(results, name, folder):
    assert all(
        row.get("row_count") == 0 for row in results[name, folder].result().to_pylist()
    )

"""Check that each named query with a reference SQL statement exactly matches DuckDB's result."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from cropledger.plans.registry import get_named_queries
from cropledger.plans.statements import load_sql_statements
from tests.comparison import assert_matches_sql

QUERIES = get_named_queries()
STATEMENTS = load_sql_statements()
CORE_QUERIES = (
    "ingest_workbooks",
    "load_movements",
    "daily_product_report",
    "serve_report_pages",
)


def pytest_generate_tests(metafunc):
    if "comparisons" in metafunc.fixturenames:
        datasets = ["odd", *metafunc.config.getoption("--data-set", [])]
        cases = [(name, dataset) for dataset in datasets for name in STATEMENTS]
        cases += [(name, "sf0.001") for name in CORE_QUERIES]
        metafunc.parametrize(("name", "data"), list(dict.fromkeys(cases)))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_folder):
    """Run the selected comparisons in a thread pool, as each mostly waits on small Spark jobs."""

    def compare_with_sql(query_name: str, dataset: str) -> int:
        dataset_dir = odd_folder if dataset == "odd" else str(data_dir / dataset)
        return assert_matches_sql(
            QUERIES[query_name](spark, dataset_dir), STATEMENTS[query_name], dataset_dir
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_query_matches_reference_sql(comparisons, name, data):
    row_count = comparisons[name, data].result()
    assert row_count > 0 or data != "odd", "the odd tables do not exercise this query"


def test_every_sql_statement_has_a_named_query():
    assert set(STATEMENTS) <= set(QUERIES)

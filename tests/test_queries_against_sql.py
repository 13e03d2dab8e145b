"""Compare query results with their reference SQL, for every query that has one."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cardsieve.plans import all_queries, all_sql_statements
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def results(request, spark, shuffling_spark, data_dir, awkward_dir, empty_dir):
    """Submit the selected queries to a thread pool, since they are mostly latency-bound on small tables."""
    datasets = {
        "standard": (spark, data_dir),
        "awkward": (shuffling_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }
    datasets["small"] = spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    queries = all_queries()

    def run_query(name, tables):
        return queries[name](*datasets[tables]).toArrow(), datasets[tables][1]

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["standard", "small", "awkward", "empty"])
@pytest.mark.parametrize("name", all_sql_statements())
def test_query_matches_reference_sql(results, name, tables):
    assert_matches_sql(*results[name, tables].result(), all_sql_statements()[name])

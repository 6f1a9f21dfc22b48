"""Check each query that has reference SQL against the result DuckDB computes from that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, sample_data_dir
from tillbook.plans.catalog import get_all_queries, get_reference_sql

QUERIES = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, spark_as_if_large, awkward_dir, empty_dir):
    """Run the selected comparisons on one dataset concurrently, since each mostly waits."""
    session, data_dir = {
        "sample": (spark, sample_data_dir("sf0.001")),
        "awkward": (spark_as_if_large, awkward_dir),
        "empty": (spark, empty_dir),
    }[request.param]
    selected = (item for item in request.session.items if item.module is request.module)
    cases = (item.callspec.params for item in selected)
    names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](session, data_dir), QUERIES[name], data_dir)

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(compare, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()

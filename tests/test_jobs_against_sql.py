"""Test that every job with a reference SQL query matches it on small, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farehouse.plans import catalog
from tests.comparison import assert_matches_sql, connect_duckdb

STATEMENTS = catalog.get_sql_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, submitted up front because small jobs leave most cores idle."""

    def compare_with_sql(data_dir: str, job_name: str) -> None:
        assert_matches_sql(
            catalog.get_all_jobs()[job_name](spark.newSession(), data_dir),
            connect_duckdb(data_dir),
            STATEMENTS[job_name],
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["data"], case["name"]): pool.submit(
            compare_with_sql, request.getfixturevalue(case["data"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, data, name):
    comparisons[data, name].result()

"""Test that every exact query matches its reference SQL statement and that every query handles empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.catalog import queries
from footfall.statements import load_statements
from tests.compare import assert_matches_statement

QUERIES = queries()
STATEMENTS = load_statements()

CASES = [
    (name, data_fixture)
    for data_fixture in ("awkward_dir", "small_dir", "empty_dir")
    for name in QUERIES
    if name in STATEMENTS or data_fixture == "empty_dir"
]
EMPTY_INPUT_ROW_COUNTS = {
    "approx_session_report": 16,
    "approx_task_reach": 15,
    "restate_reports": 15,
}


def assert_query_result(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if name in STATEMENTS:
        assert_matches_statement(result_df, STATEMENTS[name], data_dir)
    else:
        assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected cases concurrently and yield their futures, since one small query leaves most cores idle.

    Job queries run serially because they create tables in a shared database.
    """

    def set_active_session() -> None:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    parallel_pool, serial_pool = (
        ThreadPoolExecutor(threads, initializer=set_active_session)
        for threads in (4, 1)
    )
    futures = {}
    for name, data_fixture in selected_cases:
        pool = (
            serial_pool
            if QUERIES[name].__module__ == "footfall.jobs.queries"
            else parallel_pool
        )
        futures[name, data_fixture] = pool.submit(
            assert_query_result, spark, name, request.getfixturevalue(data_fixture)
        )
    yield futures
    for pool in (parallel_pool, serial_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_returns_expected_result(checks, case):
    checks[case].result()

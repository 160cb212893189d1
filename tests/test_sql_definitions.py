"""Tests that each job with a SQL definition matches it exactly on realistic, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from cellmeter.catalog import discover_jobs
from cellmeter.sql_definitions import load_sql_definitions
from tests.support import (
    to_arrow_utc,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    run_sql,
)

DEFINITIONS = load_sql_definitions()
JOBS = discover_jobs()


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected test cases concurrently, since each is too small to use all cores."""

    def run_job(name, tables):
        result_df = JOBS[name](spark.newSession(), data_dirs[tables])
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        return to_arrow_utc(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(DEFINITIONS))
@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
def test_job_matches_sql_definition(results, data_dirs, name, tables):
    result = results[name, tables].result()
    expected = run_sql(DEFINITIONS[name], data_dirs[tables])

    assert result.schema == expected.schema
    assert_rows_equal(result, collect_rows(expected))
    assert expected.num_rows or tables == "empty"


@pytest.mark.parametrize("name", sorted(JOBS.keys() - DEFINITIONS.keys()))
@pytest.mark.parametrize("tables", ["empty"])
def test_job_without_sql_definition_handles_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == 0

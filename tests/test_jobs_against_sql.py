"""Check that every job with a reference SQL query matches DuckDB's output and has a scalable query plan."""

import re

import pytest

from starcube.cli import get_jobs
from tests.comparison import REFERENCE_QUERIES, assert_matches_sql, get_query_plan
from tests.parallel import run_concurrently


@pytest.fixture(scope="module")
def results(request, spark, data_folders):
    def run_job(data, name):
        result_df = get_jobs()[name](spark, data_folders[data])
        return get_query_plan(result_df), result_df.toArrow()

    yield from run_concurrently(request, run_job)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("data", ["awkward", "empty", "sample"])
def test_job_matches_reference_sql(results, data_folders, data, name):
    _, result = results[data, name].result()
    assert_matches_sql(result, data_folders[data], REFERENCE_QUERIES[name])


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
@pytest.mark.parametrize("data", ["sample"])
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(results, data, name):
    plan, _ = results[data, name].result()
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )

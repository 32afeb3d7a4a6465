"""Compare each job that has a SQL equivalent against its reference statement."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from cellkpi.jobs import all_jobs
from cellkpi.statements import list_statement_names
from tests.support import (
    assert_matches_statement,
    large_table_paths,
    get_physical_plan,
    recording_plans,
)

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in list_statement_names() if name in JOBS]
FORBIDDEN_PLAN_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def comparisons(request, spark):
    """Yield a comparison future per selected job, run concurrently as each leaves cores idle."""
    source = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def run_and_compare(name: str) -> list[str]:
        result_df = JOBS[name](spark, source)
        assert_matches_statement(result_df, name, source)
        return [get_physical_plan(result_df), *recorded_plans]

    scale_context = (
        large_table_paths(spark) if request.param == "awkward_data" else nullcontext()
    )
    with scale_context, recording_plans() as recorded_plans, ThreadPoolExecutor(
        4
    ) as pool:
        yield {name: pool.submit(run_and_compare, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql_without_forbidden_plan_operators(comparisons, name):
    assert not list(filter(FORBIDDEN_PLAN_OPERATORS.search, comparisons[name].result()))

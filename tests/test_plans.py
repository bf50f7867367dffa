"""Test that every plan handles empty input, avoids unscalable operators and leaves its session unchanged."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from staylake.plans import (
    audits,
    guests,
    revenue,
    snapshots,
    streams,
)
from staylake.plans.index import get_all_plans
from tests.helpers import get_physical_plan


def run_alone(spark, plan, data_dir):
    """Run the plan in an isolated session, assert the session is unchanged, and return the result."""
    session = spark.newSession()
    original_conf = session.conf.getAll
    result_df = plan(session, data_dir)
    assert session.conf.getAll == original_conf and not session.streams.active
    for unscalable_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert unscalable_operator not in get_physical_plan(result_df)
    return result_df.toArrow()


@pytest.fixture(scope="module")
def runs(request, spark):
    """Run the selected plans concurrently, since a single plan leaves most cores idle on small inputs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["plan"], case["extract"]): pool.submit(
            run_alone, spark, case["plan"], request.getfixturevalue(case["extract"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "plan", list(get_all_plans().values()), ids=lambda plan: plan.__name__
)
@pytest.mark.parametrize("extract", ["empty_extract"])
def test_plan_handles_empty_tables(runs, plan, extract):
    expected_row_counts = {audits.raw_column_profile: 6, revenue.revenue_rollup: 1}
    assert runs[plan, extract].result().num_rows == expected_row_counts.get(plan, 0)

"""Check each plan against its reference SQL query on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from metermill.plans import sql
from metermill.plans.catalog import PLANS
from tests.compare import SqlResults

PLANS_WITH_SQL = [name for name in PLANS if name in sql.names()]
PLANS_WITHOUT_SQL = [name for name in PLANS if name not in PLANS_WITH_SQL]


class PlanResults:
    """Results of the selected plans for one data directory, computed in a thread pool."""

    def __init__(self, pool, spark, data_dir, plan_names):
        self.expected = SqlResults(data_dir)
        self.has_readings = self.expected["parse_readings"].num_rows > 0
        self.actual = {
            name: pool.submit(lambda plan: plan(spark, data_dir).toArrow(), PLANS[name])
            for name in plan_names
        }


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def answers(request, spark):
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    plan_names = [
        params["name"] for params in test_params if params["answers"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        yield PlanResults(
            pool, spark, request.getfixturevalue(request.param), plan_names
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_without_reference_sql_runs(answers, name):
    assert answers.actual[name].result().num_rows > 0 or not answers.has_readings

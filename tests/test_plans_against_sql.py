"""Check every plan that has an exact result against its reference SQL query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from eventloom.plans import find_plans
from tests.comparison import assert_matches_sql


def get_reference_sql(plan) -> str | None:
    module_name = f"{plan.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{plan.__name__.upper()}_SQL", None
    )


PLANS_WITH_SQL = {
    name: plan for name, plan in find_plans().items() if get_reference_sql(plan)
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(plan, data_dir):
        assert_matches_sql(plan(spark, data_dir), get_reference_sql(plan), data_dir)

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["plan"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["standard_tables", "awkward_tables"])
@pytest.mark.parametrize("plan", PLANS_WITH_SQL.values(), ids=list(PLANS_WITH_SQL))
def test_plan_matches_reference_sql(comparisons, plan, tables):
    comparisons[plan, tables].result()

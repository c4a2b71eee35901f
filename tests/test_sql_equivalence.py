"""Check that every query with a reference SQL statement returns the same columns and rows.

Each query runs on a realistic event log, on empty tables, and on edge cases with settings that
force large-data query plans. The physical plans for its result and for anything it writes must
not contain operators that cannot scale.
"""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import LABEL, assert_matches_sql, get_physical_plan, stored_plans
from tests.datasets import LARGE_DATA_CONF
from tillhouse import queries

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
]
STATEMENTS = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in MODULES
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}
CONF_BY_DATASET = {"sample_dir": {}, "empty_dir": {}, "awkward_dir": LARGE_DATA_CONF}


def compare(spark, query, folder, settings, plans):
    session = spark.newSession()
    label = f"{query.__name__} on {folder}"
    for key, value in {**settings, LABEL: label}.items():
        session.conf.set(key, value)
    result = query(session, folder)
    for plan in (get_physical_plan(result), *plans.pop(label, [])):
        for slow_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert slow_operator not in plan
    assert_matches_sql(result, STATEMENTS[query], folder)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each small job leaves most cores idle."""
    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    with stored_plans() as plans:
        for test in selected_tests:
            query, dataset = (
                test.callspec.params["query"],
                test.callspec.params["dataset"],
            )
            args = (
                query,
                request.getfixturevalue(dataset),
                CONF_BY_DATASET[dataset],
                plans,
            )
            futures[query, dataset] = pool.submit(compare, spark, *args)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", STATEMENTS)
@pytest.mark.parametrize("dataset", CONF_BY_DATASET)
def test_query_matches_reference_sql(comparisons, query, dataset):
    comparisons[query, dataset].result()

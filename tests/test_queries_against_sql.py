"""Run every query on three snapshots and compare it with its DuckDB SQL or reference implementation, if any."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from scaletrend.plans.catalog import QUERIES
from tests.compare import assert_same_rows, run_sql
from tests.plain_deliveries import one_at_a_time

# Sums of squares lose about half their significant digits when a fit is nearly perfect.
TOLERANCES = {"linear_fit": 1e-6, "trend_breakpoint": 1e-6}

REFERENCE_IMPLEMENTATIONS = {"stream_all_sources": one_at_a_time}


def statement(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected queries concurrently and yield their futures, keyed by query name and snapshot.

    On data this small, a single query leaves most cores idle.
    """

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["snapshot"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["snapshot"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(results, request, name, snapshot):
    result = results[name, snapshot].result()
    if snapshot != "empty_dir":
        assert result.num_rows > 0
    if sql := statement(name):
        assert_same_rows(
            result,
            run_sql(sql, request.getfixturevalue(snapshot)),
            TOLERANCES.get(name, 1e-9),
        )
    elif name in REFERENCE_IMPLEMENTATIONS:
        assert_same_rows(
            result, REFERENCE_IMPLEMENTATIONS[name](request.getfixturevalue(snapshot))
        )

"""Tests that run every plan on generated, edge-case and empty tables, comparing with reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.awkward import build_edge_case_tables
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import get_formatted_plan, write_snapshot
from tidegate.plans import all_plans
from tidegate.plans.profiling import raw_preview
from tidegate.sources.snapshot import read_snapshot

# These columns depend on wall-clock time, error message text or random mask overlap. The job tests cover them.
COLUMNS_NOT_IN_SQL = {
    "stage_window": ["latency_seconds"],
    "stage_valid_rows": ["processed_at"],
    "stage_atomic_replace": ["processed_at"],
    "quarantine_invalid_rows": ["validation_errors", "quarantined_at"],
    "defect_routing_drill": [
        "faulty_rows",
        "faulty_payloads",
        "staged_rows",
        "quarantined_rows",
    ],
    "compact_streamed_tables": ["files_before"],
}


def get_reference_sql(plan):
    module = f"{plan.__module__}_sql"
    return (
        getattr(import_module(module), plan.__name__.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def snapshot(request, data_dir, tmp_path_factory):
    if request.param == "generated":
        return str(data_dir / "sf0.001")
    tables = build_edge_case_tables() if request.param == "awkward" else {}
    return write_snapshot(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def outcomes(request, spark, snapshot):
    """Map each selected plan to a future of its rows and physical plan. Separate sandboxes let them run concurrently."""

    def run_plan(plan):
        result_df = plan(spark, snapshot)
        return result_df.toArrow(), get_formatted_plan(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_plan
    ]
    selected_plans = dict.fromkeys(case["plan"] for case in cases)
    with ThreadPoolExecutor(4) as pool:
        yield {plan: pool.submit(run_plan, plan) for plan in selected_plans}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", all_plans().values())
def test_plan(outcomes, snapshot, plan):
    rows, physical_plan = outcomes[plan].result()
    if sql := get_reference_sql(plan):
        assert_same_rows(
            rows, run_sql(snapshot, sql), COLUMNS_NOT_IN_SQL.get(plan.__name__, ())
        )
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan


def test_preview_returns_up_to_ten_unmodified_rows(spark, snapshot):
    preview_df = raw_preview(spark, snapshot)
    raw_df = read_snapshot(spark, snapshot, "raw_events")
    assert preview_df.count() == min(raw_df.count(), 10)
    assert preview_df.exceptAll(raw_df).isEmpty()

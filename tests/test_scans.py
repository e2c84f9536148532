"""Test job and report scans and shuffles by inspecting the query plan of every written or checkpointed DataFrame."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.helpers import (
    at,
    envelope,
    make_df,
    payload,
    get_formatted_plan,
    quarantined,
    run_id,
    staged,
    values,
    write_parquet,
)
from tidegate import schemas
from tidegate.functions.windows import Windows
from tidegate.jobs import publish, quarantine, stage
from tidegate.operators.bloom import apply_bloom_filter
from tidegate.reports.ids import find_duplicate_ids
from tidegate.reports.quarantine import get_id_resolution_status
from tidegate.reports.staged import find_ids_published_in_other_windows
from tidegate.sources.files import ParquetSource


@pytest.fixture(autouse=True)
def large_tables(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000000",
        }
    )


@pytest.fixture
def plans(monkeypatch):
    """Capture the query plans of DataFrames written or checkpointed after fixture setup."""
    captured_plans = []

    def spy_on(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_formatted_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(DataFrame, "checkpoint", lambda df: df)
    for method_name in ("parquet", "insertInto"):
        spy_on(DataFrameWriter, method_name, lambda writer: writer._df)
    yield captured_plans
    assert not any(
        re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
        for plan in captured_plans
    )


@pytest.fixture
def stored(spark, tmp_path):
    def make_parquet_source(name, rows, schema=schemas.ENVELOPE):
        write_parquet(tmp_path / f"{name}.parquet", rows, schema)
        return ParquetSource(spark, name, str(tmp_path / f"{name}.parquet"), schema)

    return make_parquet_source


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_non_contiguous_windows_are_scanned_once_with_all_ranges_pushed_down(
    warehouse, stored, plans
):
    raw = stored(
        "landing", [envelope(payload(window), at(window)) for window in range(6)]
    )
    stage.run_windows(raw, warehouse, Windows.named(map(run_id, range(0, 200, 2))))

    (scan_plan,) = (plan for plan in plans if "landing.parquet" in plan)
    assert (
        scan_plan.count("landing.parquet") == 1
        and scan_plan.count("GreaterThanOrEqual(loaded_at") == 100
    )
    assert sum("parseJson" in plan for plan in plans) == 1
    assert values(warehouse.staging.read(), "id") == [0, 2, 4]


def test_prod_is_scanned_once_with_recent_id_ranges_pushed_down(spark, stored):
    prod_df = stored("history", [staged(1)], schemas.STAGED_EVENT).read()
    staging_df = make_df(
        spark, [staged(5), staged(9), staged(10**12)], schemas.STAGED_EVENT
    )
    quarantine_df = make_df(
        spark,
        [quarantined(payload(event_id)) for event_id in (5, 9, 10**12)],
        schemas.QUARANTINED_EVENT,
    )
    for report in (
        find_ids_published_in_other_windows(staging_df, prod_df),
        get_id_resolution_status(quarantine_df, staging_df, prod_df),
    ):
        plan = get_formatted_plan(report)
        assert plan.count("history.parquet") == 1
        assert "Or(And(GreaterThanOrEqual(id,5),LessThanOrEqual(id,9))," in plan


def test_published_hashes_are_filtered_before_any_shuffle(spark, sandbox, plans):
    prod = sandbox.warehouse(
        prod=make_df(spark, [staged(1)], schemas.STAGED_EVENT)
    ).prod
    publish.append_new_payloads(
        make_df(spark, [staged(2, 1)], schemas.STAGED_EVENT), prod
    )
    (plan,) = (plan for plan in plans if prod.name in plan)
    assert re.findall(
        "Exchange|BroadcastHashJoin LeftSemi", plan.partition(prod.name)[0]
    )[-1].endswith("LeftSemi")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 50), "id"
    )
    assert (
        filtered_df.filter("id % 50 = 0").count() == 2000 and filtered_df.count() < 3000
    )


def test_noop_redrive_does_not_shuffle_payloads(spark, sandbox, plans):
    warehouse = sandbox.warehouse(
        quarantine=make_df(spark, [quarantined("{")], schemas.QUARANTINED_EVENT)
    )
    quarantine.redrive(warehouse)
    plans.clear()
    quarantine.redrive(warehouse)
    (plan,) = plans
    assert "hashed_json" in get_shuffled_columns(plan) and not get_shuffled_columns(
        plan
    ) & {"data", "event", "errors"}


def test_unique_ids_are_filtered_out_before_full_aggregation(stored, plans):
    plan = get_formatted_plan(
        find_duplicate_ids(
            stored(
                "landing", [envelope(payload(event_id)) for event_id in (1, 2, 2)]
            ).read()
        )
    )
    assert [get_shuffled_columns(count_plan) for count_plan in plans] == [
        {"id", "count"}
    ]
    operators_top_down = re.findall(
        "Expand|Exchange|BroadcastHashJoin LeftSemi", plan.partition("Scan parquet")[0]
    )
    assert operators_top_down[-1].endswith("LeftSemi")

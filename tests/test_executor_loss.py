"""Test that job results are unchanged when all executor state is lost between steps."""

import json

import pytest

from tests.helpers import (
    START,
    at,
    envelope,
    make_df,
    payload,
    make_raw_source,
    staged,
    values,
)
from tidegate import schemas
from tidegate.jobs import merge, stage
from tidegate.jobs.load import Loader
from tidegate.operators.numbering import number_rows
from tidegate.sources import layouts


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does on executor loss."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture
def loss_before(spark, monkeypatch):
    def patch_write_method(table, method_name):
        original_write = getattr(table, method_name)

        def simulate_executor_loss_then_write(*args, **kwargs):
            simulate_executor_loss(spark)
            return original_write(*args, **kwargs)

        monkeypatch.setattr(table, method_name, simulate_executor_loss_then_write)

    return patch_write_method


def test_row_numbers_are_stable_after_executor_loss(spark):
    numbered_df = number_rows(
        spark.range(5000).selectExpr("id", "id % 3 AS tied"), ["tied"], "n"
    ).rows
    before = values(numbered_df, "n", "id")
    simulate_executor_loss(spark)
    assert values(numbered_df, "n", "id") == before


def test_staging_recovers_from_executor_loss(spark, warehouse, loss_before):
    loss_before(warehouse.staging, "point_at")
    loss_before(warehouse.quarantine, "overwrite")
    loss_before(warehouse.statistics, "append")
    stats_df = stage.run_window(
        make_raw_source(spark, map(envelope, (payload(1), "{", "{"))),
        warehouse,
        START,
        at(1),
    )

    assert values(
        stats_df, "rows_read", "rows_written_staging", "rows_quarantined"
    ) == [(3, 1, 1)]
    assert (
        values(warehouse.staging.read(), "id"),
        values(warehouse.quarantine.read(), "data"),
    ) == ([1], ["{"])


def test_load_recovers_from_executor_loss(spark, sandbox, loss_before):
    loader = Loader(spark, sandbox.name("raw_events"))
    loss_before(loader.table, "append")
    loader.load_run(
        spark.range(300).selectExpr(
            "id * 999 AS record_no", "'' AS event_type", "string(id) AS message"
        )
    )

    events = map(json.loads, values(loader.table.read(), "data"))
    assert sorted((event["id"], event["message"]) for event in events) == [
        (n + 1, str(n)) for n in range(300)
    ]


def test_merge_recovers_from_executor_loss(spark, sandbox, loss_before):
    table = sandbox.table("by_id", layouts.EVENTS_BY_ID)
    loss_before(table, "overwrite")
    for window, ids in enumerate([(1, 2), (2, 3)]):
        merge.merge_events(
            table,
            make_df(
                spark,
                [staged(event_id, window) for event_id in ids],
                schemas.STAGED_EVENT,
            ),
        )
    assert values(table.read(), "id", "source_loaded_at") == [
        (1, at(0)),
        (2, at(1)),
        (3, at(1)),
    ]

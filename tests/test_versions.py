"""Tests for window versioning: consistent reads, zero-copy publishing, replays during promotion, and vacuuming."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from threading import Event

import pytest

from tests.helpers import (
    START,
    at,
    envelope,
    make_df,
    payload,
    make_raw_source,
    records,
    run_id,
    staged,
    values,
)
from tidegate import schemas
from tidegate.jobs import publish, stage
from tidegate.jobs.housekeeping import vacuum_versions
from tidegate.plans.drills import interleave_job
from tidegate.session import run_concurrently
from tidegate.sources import layouts
from tidegate.sources.raw import append_envelopes
from tidegate.sources.tables import AppendOnlyTable
from tidegate.storage import StoragePath
from tidegate.streaming.micro_batches import StreamConfig
from tidegate.streaming.staging import publish_stream


@pytest.fixture
def stage_ids(spark, warehouse):
    def run(*ids, atomic=False):
        raw = make_raw_source(spark, [envelope(payload(event_id)) for event_id in ids])
        stage.run_window(raw, warehouse, START, at(1), atomic)

    return run


def run_once(job):
    pending = [job]
    return lambda: pending and pending.pop()()


def test_rows_arriving_mid_run_are_counted_in_all_tables_or_none(
    spark, sandbox, warehouse
):
    raw = AppendOnlyTable(spark, sandbox.name("raw_events"), layouts.RAW)
    append_envelopes(raw, make_df(spark, [envelope(payload(1))]))
    append_late_rows = run_once(
        lambda: append_envelopes(
            raw, make_df(spark, [envelope(payload(2)), envelope("{")])
        )
    )
    patched_warehouse = replace(
        warehouse,
        staging=interleave_job(warehouse.staging, "point_at", append_late_rows),
    )
    count_columns = ("rows_read", "rows_written_staging", "rows_quarantined")

    assert values(
        stage.run_window(raw, patched_warehouse, START, at(1)), *count_columns
    ) == [(1, 1, 0)]
    assert (warehouse.staging.read().count(), warehouse.quarantine.read().count()) == (
        1,
        0,
    )
    assert values(stage.replay_late(raw, warehouse), *count_columns) == [(3, 2, 1)]
    assert StoragePath(spark, f"{raw.location}/_temporary").names() == []
    version_path = (
        StoragePath(spark, warehouse.staging.store.location)
        / warehouse.staging.versions()[run_id(0)]
    )
    assert version_path.names() == [f"job_run_id={run_id(0)}"]


def test_run_latency_is_apportioned_across_windows(spark, warehouse):
    statistics_df = stage.run_range(
        make_raw_source(spark, [envelope(payload())] * 7), warehouse, START, at(3)
    )
    rows = records(statistics_df.orderBy("job_run_id"))
    elapsed_seconds = (
        rows[0]["run_completed_at"] - rows[0]["run_started_at"]
    ).total_seconds()
    assert [row["latency_seconds"] / elapsed_seconds for row in rows] == pytest.approx(
        [0.8, 0.1, 0.1], rel=0.1
    )


def test_publish_reuses_staged_files(warehouse, stage_ids):
    stage_ids(1, 2)
    staged_files = warehouse.staging.read().inputFiles()
    publish.publish_ready_windows(warehouse)
    assert (
        warehouse.prod.read().inputFiles() == staged_files
        and warehouse.staging.partitions() == set()
    )

    stage_ids(3)
    stage_ids()
    assert values(warehouse.prod.read(), "id") == [1, 2]


@pytest.mark.parametrize("streamed", [False, True])
@pytest.mark.parametrize(
    ("role", "step"), [("prod", "point_at"), ("staging", "drop_versions")]
)
def test_replay_during_promotion_is_published_by_next_run(
    sandbox, warehouse, stage_ids, role, step, streamed
):
    def promote(tables):
        if streamed:
            publish_stream(
                tables.statistics.stream(),
                tables,
                StreamConfig(sandbox.progress_folder),
            ).awaitTermination()
        else:
            publish.publish_ready_windows(tables)

    stage_ids(1)
    promote(
        replace(
            warehouse,
            **{
                role: interleave_job(
                    getattr(warehouse, role), step, run_once(lambda: stage_ids(1, 2))
                )
            },
        )
    )
    assert (
        values(warehouse.prod.read(), "id"),
        values(warehouse.staging.read(), "id"),
    ) == ([1], [1, 2])
    promote(warehouse)
    assert (values(warehouse.prod.read(), "id"), warehouse.staging.partitions()) == (
        [1, 2],
        set(),
    )


def test_stale_promotion_does_not_overwrite_newer_version(
    warehouse, stage_ids, monkeypatch
):
    stage_ids(1)
    real_audit = publish.audit_windows
    publish_newer = run_once(
        lambda: (stage_ids(1, 2), publish.publish_ready_windows(warehouse))
    )
    monkeypatch.setattr(
        publish,
        "audit_windows",
        lambda df, limits: (publish_newer(), real_audit(df, limits=limits))[1],
    )
    assert publish.publish_ready_windows(warehouse) == set()
    assert values(warehouse.prod.read(), "id") == [1, 2]


def test_sql_readers_of_prod_see_only_complete_versions(spark, warehouse, stage_ids):
    stage_ids(0, 1)
    publish.publish_ready_windows(warehouse)
    finished = Event()

    def republish():
        try:
            for version in (10, 20, 30):
                stage_ids(version, version + 1)
                publish.publish_ready_windows(warehouse)
        finally:
            finished.set()

    def poll_prod():
        seen = set()
        while not finished.is_set():
            seen.add(tuple(values(spark.table(warehouse.prod.name), "id")))
        return seen

    assert (
        {(0, 1)}
        < run_concurrently(spark, [republish, poll_prod])[1]
        <= {(0, 1), (10, 11), (20, 21), (30, 31)}
    )


def test_stale_rows_do_not_reappear_after_swap_and_drop(spark, warehouse, stage_ids):
    stage_ids(90)
    stage_ids(1, atomic=True)
    publish.publish_ready_windows(warehouse)
    warehouse.staging.append(make_df(spark, [staged(5)], schemas.STAGED_EVENT))
    assert values(warehouse.staging.read(), "id") == [5]


def test_superseded_versions_are_vacuumed_after_grace_period(
    spark, warehouse, stage_ids
):
    stage_ids(1)
    superseded_path = StoragePath(
        spark, warehouse.staging.store.folder(*warehouse.staging.versions().popitem())
    )
    stage_ids(2)
    publish.publish_ready_windows(warehouse)
    stage_ids(3)

    assert (
        vacuum_versions(warehouse, datetime.now(UTC)) == 0 and superseded_path.names()
    )
    assert (
        vacuum_versions(warehouse, datetime.now(UTC) + timedelta(days=2)) == 1
        and not superseded_path.names()
    )
    assert (
        values(warehouse.prod.read(), "id"),
        values(warehouse.staging.read(), "id"),
    ) == ([2], [3])

"""Test the staging job: routing, statistics, replays, failures and concurrency."""

import json
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from threading import Event

import pytest
from pyspark.sql.functions import raise_error

from tests.helpers import (
    ABSENT,
    START,
    ONE_MICROSECOND,
    DataFrameSource,
    at,
    envelope,
    make_df,
    payload,
    quarantined,
    make_raw_source,
    records,
    run_id,
    staged,
    values,
    write_parquet,
)
from tidegate import schemas
from tidegate.functions.windows import Windows
from tidegate.jobs import stage
from tidegate.operators.run_state import get_window_states
from tidegate.plans.drills import SimulatedOutage, inject_failure
from tidegate.session import run_concurrently
from tidegate.sources import layouts
from tidegate.sources.files import ParquetSource
from tidegate.sources.tables import MissingDatabaseError, ReplaceableTable
from tidegate.storage import StoragePath

INVALID_PAYLOAD = payload(4, message=None, event_ts=ABSENT)
RENAMED_FIELD_PAYLOAD = payload(5, event_type=ABSENT, type="event_one")
MIXED_ENVELOPES = [
    envelope(payload(1)),
    envelope(payload(1)),
    envelope(payload(1, message="same id")),
    envelope(payload(2, user_id=8, Zone=None), at(1) - ONE_MICROSECOND),
    envelope(INVALID_PAYLOAD, START + ONE_MICROSECOND, "a"),
    envelope(INVALID_PAYLOAD, START, "b"),
    envelope(RENAMED_FIELD_PAYLOAD),
    envelope(payload(6), START - ONE_MICROSECOND),
    envelope(payload(7), at(1)),
]


def test_run_window_routes_rows_and_records_statistics(spark, warehouse):
    test_started_at = datetime.now(UTC)
    (stats,) = records(
        stage.run_window(
            make_raw_source(spark, MIXED_ENVELOPES), warehouse, START, at(1)
        )
    )

    assert (stats["job_run_id"], stats["window_start"], stats["window_end"]) == (
        run_id(0),
        START,
        at(1),
    )
    assert (
        stats["rows_read"],
        stats["rows_written_staging"],
        stats["rows_quarantined"],
    ) == (7, 4, 2)
    assert stats["unexpected_columns"] == ["Zone", "user_id"]
    assert (stats["source_table"], stats["status"], stats["error_message"]) == (
        "raw.raw_events",
        "success",
        None,
    )
    assert (
        test_started_at
        <= stats["run_started_at"]
        < stats["run_completed_at"]
        <= stats["created_at"]
    )
    assert stats["latency_seconds"] > 0

    staged_events = records(warehouse.staging.read())
    assert sorted(event["id"] for event in staged_events) == [1, 1, 1, 2]
    assert all(
        list(event) == schemas.STAGED_EVENT.names
        and event["processed_at"] >= test_started_at
        for event in staged_events
    )

    quarantined_by_payload = {
        row["data"]: row for row in records(warehouse.quarantine.read())
    }
    assert set(quarantined_by_payload) == {INVALID_PAYLOAD, RENAMED_FIELD_PAYLOAD}
    assert (
        envelope(INVALID_PAYLOAD, START, "b").items()
        <= quarantined_by_payload[INVALID_PAYLOAD].items()
    )
    errors = json.loads(quarantined_by_payload[INVALID_PAYLOAD]["validation_errors"])
    error_details = [(error["type"], error["loc"]) for error in errors]
    assert error_details == [("missing", ["event_ts"]), ("string_type", ["message"])]
    assert all(error["msg"] for error in errors)
    assert (
        quarantined_by_payload[INVALID_PAYLOAD]["error_count"] == 2
        and quarantined_by_payload[INVALID_PAYLOAD]["quarantined_at"] >= test_started_at
    )


@pytest.mark.parametrize(
    ("start", "end"),
    [(START.replace(tzinfo=None), at(1)), (START, at(2)), (at(1), START)],
)
def test_bounds_must_be_timezone_aware_and_span_one_window(
    spark, warehouse, start, end
):
    with pytest.raises(ValueError):
        stage.run_window(make_raw_source(spark, MIXED_ENVELOPES), warehouse, start, end)
    assert not spark.catalog.tableExists(warehouse.statistics.name)


def test_replay_removes_stale_rows_and_preserves_other_windows(spark, sandbox):
    warehouse = sandbox.warehouse(
        staging=make_df(
            spark, [staged(90, window) for window in range(4)], schemas.STAGED_EVENT
        ),
        quarantine=make_df(
            spark,
            [quarantined("stale", window) for window in range(4)],
            schemas.QUARANTINED_EVENT,
        ),
    )
    raw = make_raw_source(
        spark,
        [
            envelope(payload(1), at(0)),
            envelope(INVALID_PAYLOAD, at(1)),
            envelope(payload(3), at(3)),
        ],
    )
    for windows_per_pass in (3, 2):
        stats_df = stage.run_windows(
            raw, warehouse, Windows.between(at(0), at(3)), windows_per_pass
        )
        assert values(stats_df, "job_run_id", "rows_read") == [
            (run_id(0), 1),
            (run_id(1), 1),
            (run_id(2), 0),
        ]
        assert values(warehouse.staging.read(), "job_run_id", "id") == [
            (run_id(0), 1),
            (run_id(3), 90),
        ]
        assert values(warehouse.quarantine.read(), "job_run_id", "data") == [
            (run_id(1), INVALID_PAYLOAD),
            (run_id(3), "stale"),
        ]


def assert_failed_with(warehouse, label):
    (stats,) = records(warehouse.statistics.read())
    assert (stats["job_run_id"], stats["status"], stats["error_message"]) == (
        run_id(0),
        "failed",
        label,
    )
    assert (stats["rows_written_staging"], stats["rows_quarantined"]) == (0, 0)
    assert (
        stats["run_started_at"] < stats["run_completed_at"]
        and stats["latency_seconds"] > 0
    )


@pytest.mark.parametrize(
    ("role", "method", "label"),
    [
        ("staging", "ensure", "ensure_tables_failed"),
        ("staging", "point_at", "staging_write_failed"),
        ("quarantine", "overwrite", "quarantine_write_failed"),
    ],
)
def test_table_failure_is_recorded_and_raised(spark, warehouse, role, method, label):
    failing_warehouse = replace(
        warehouse, **{role: inject_failure(getattr(warehouse, role), method)}
    )
    with pytest.raises(SimulatedOutage):
        stage.run_window(
            make_raw_source(spark, MIXED_ENVELOPES), failing_warehouse, START, at(1)
        )
    assert_failed_with(warehouse, label)


def test_missing_database_error_is_recorded_and_raised(spark, warehouse):
    table_in_missing_db = ReplaceableTable(
        spark, "nowhere.bad_rows", layouts.QUARANTINE
    )
    with pytest.raises(MissingDatabaseError, match="nowhere"):
        stage.run_window(
            make_raw_source(spark, MIXED_ENVELOPES),
            replace(warehouse, quarantine=table_in_missing_db),
            START,
            at(1),
        )
    assert_failed_with(warehouse, "ensure_tables_failed")


@pytest.mark.parametrize("exists", [False, True])
def test_missing_or_corrupt_source_is_recorded_as_read_failure(
    spark, warehouse, tmp_path, exists
):
    path = tmp_path / "raw.parquet"
    if exists:
        path.write_text("made up for the test: this is not Parquet")
    with pytest.raises(Exception, match="raw.parquet"):
        stage.run_window(
            ParquetSource(spark, "raw.raw_events", str(path), schemas.ENVELOPE),
            warehouse,
            START,
            at(1),
        )
    assert_failed_with(warehouse, "read_failed")


def test_validation_exception_is_recorded_as_validation_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    write_parquet(tmp_path / "raw.parquet", MIXED_ENVELOPES)
    original_route = stage.route
    error_expr = raise_error("bug").cast("boolean")
    monkeypatch.setattr(
        stage, "route", lambda df: original_route(df).withColumn("valid", error_expr)
    )
    with pytest.raises(Exception, match="bug"):
        stage.run_window(
            DataFrameSource(spark.read.parquet(str(tmp_path))), warehouse, START, at(1)
        )
    assert_failed_with(warehouse, "validation_failed")


def test_statistics_write_error_is_recorded_as_failure(spark, warehouse, monkeypatch):
    append_fns = iter(
        [
            inject_failure(warehouse.statistics, "append").append,
            warehouse.statistics.append,
        ]
    )
    monkeypatch.setattr(
        warehouse.statistics,
        "append",
        lambda *args, **kwargs: next(append_fns)(*args, **kwargs),
    )
    with pytest.raises(SimulatedOutage):
        stage.run_window(
            make_raw_source(spark, MIXED_ENVELOPES), warehouse, START, at(1)
        )
    assert_failed_with(warehouse, "stats_write_failed")


def test_statistics_write_error_does_not_mask_original_error(spark, warehouse):
    failing_warehouse = replace(
        warehouse,
        staging=inject_failure(warehouse.staging, "point_at"),
        statistics=inject_failure(warehouse.statistics, "append"),
    )
    with pytest.raises(SimulatedOutage, match="point_at"):
        stage.run_window(
            make_raw_source(spark, MIXED_ENVELOPES), failing_warehouse, START, at(1)
        )


def test_concurrent_runs_are_isolated(spark, warehouse):
    for non_empty_windows in ([0, 1, 2], [1, 3]):
        rows = [
            envelope(data, at(window))
            for window in non_empty_windows
            for data in (payload(window), INVALID_PAYLOAD)
        ]
        runs = [
            partial(
                stage.run_window,
                make_raw_source(spark, rows),
                warehouse,
                at(n),
                at(n + 1),
            )
            for n in range(4)
        ]
        run_concurrently(spark, runs)
        assert values(warehouse.staging.read(), "job_run_id", "id") == [
            (run_id(window), window) for window in non_empty_windows
        ]
        assert values(warehouse.quarantine.read(), "job_run_id") == list(
            map(run_id, non_empty_windows)
        )
    run_statuses = values(warehouse.statistics.read(), "job_run_id", "status")
    assert run_statuses == [(run_id(n // 2), "success") for n in range(8)]


def test_catch_up_recovers_from_failure_and_is_idempotent(spark, warehouse):
    raw = make_raw_source(spark, MIXED_ENVELOPES)
    stage.run_range(raw, warehouse, at(0), at(2))
    with pytest.raises(SimulatedOutage):
        stage.run_window(
            raw,
            replace(warehouse, staging=inject_failure(warehouse.staging, "ensure")),
            START,
            at(1),
        )

    assert values(stage.catch_up(raw, warehouse), "job_run_id") == [
        run_id(-1),
        run_id(0),
    ]
    assert stage.catch_up(raw, warehouse).isEmpty()
    assert values(get_window_states(warehouse.statistics.read()), "done") == [True] * 3
    assert values(warehouse.staging.read(), "id") == [1, 1, 1, 2, 6, 7]


def test_replay_late_reprocesses_only_windows_with_late_rows(spark, warehouse):
    on_time_rows = [envelope(payload(window), at(window)) for window in range(3)]
    stage.run_range(make_raw_source(spark, on_time_rows), warehouse, at(0), at(3))
    raw = make_raw_source(
        spark,
        [
            *on_time_rows,
            *(envelope(payload(10 + window), at(window)) for window in (0, 2, 3)),
        ],
    )

    stats_df = stage.replay_late(raw, warehouse, since=at(2) + ONE_MICROSECOND)
    assert values(stats_df, "job_run_id", "rows_read") == [(run_id(2), 2)]
    assert stage.find_late_windows(raw, warehouse).ids == {run_id(0)}
    assert values(warehouse.staging.read(), "id") == [0, 1, 2, 12]


def test_readers_see_consistent_versions_during_atomic_swaps(spark, warehouse):
    staging = warehouse.staging.ensure()
    staging.overwrite(
        make_df(spark, [staged(0)] * 50 + [staged(99, 1)], schemas.STAGED_EVENT)
    )
    swaps_finished = Event()

    def swap_versions():
        try:
            for version in (1, 2, 3):
                raw = make_raw_source(spark, [envelope(payload(version))] * 50)
                stage.run_window(raw, warehouse, START, at(1), atomic=True)
        finally:
            swaps_finished.set()

    def poll_staging():
        snapshots = []
        while not swaps_finished.is_set():
            snapshots.append(values(staging.read([run_id(0)]), "id"))
        return snapshots

    _, snapshots = run_concurrently(spark, [swap_versions, poll_staging])
    assert snapshots and all(ids == [ids[0]] * 50 for ids in snapshots)
    assert values(staging.read(), "id") == [3] * 50 + [99]
    table_names = {table.name for table in spark.catalog.listTables(staging.database)}
    assert table_names == {"staging", "staging_versions", "quarantine", "statistics"}


def test_swapped_window_can_be_overwritten_and_cleared(spark, warehouse):
    staging = warehouse.staging
    stage.run_window(
        make_raw_source(spark, MIXED_ENVELOPES), warehouse, START, at(1), atomic=True
    )
    assert values(staging.read(), "id") == [1, 1, 1, 2]
    assert (
        warehouse.quarantine.read().count(),
        values(warehouse.statistics.read(), "status"),
    ) == (2, ["success"])
    staging.overwrite(make_df(spark, [staged(8)], schemas.STAGED_EVENT))
    assert values(staging.read(), "id") == [8]
    stage.run_window(make_raw_source(spark, []), warehouse, START, at(1), atomic=True)
    assert staging.read().isEmpty()
    assert staging.partitions() == set()


def test_failed_swap_preserves_previous_version(spark, warehouse):
    staging = warehouse.staging.ensure()
    staging.overwrite(make_df(spark, [staged(8)], schemas.STAGED_EVENT))
    with pytest.raises(Exception, match="broken row"):
        staging.overwrite(
            staging.read().withColumn("id", raise_error("broken row").cast("bigint"))
        )
    assert values(staging.read(), "id") == [8]
    assert StoragePath(spark, staging.store.location).names() == list(
        staging.versions().values()
    )


def test_swapped_window_is_unaffected_by_writes_to_other_windows(spark, warehouse):
    raw = make_raw_source(spark, MIXED_ENVELOPES)
    stage.run_window(raw, warehouse, START, at(1), atomic=True)
    stage.run_range(raw, warehouse, at(1), at(3))
    assert values(warehouse.staging.read(), "id") == [1, 1, 1, 2, 7]

"""Tests for retention and redrive of the quarantine table."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tests.helpers import (
    ABSENT,
    ONE_MICROSECOND,
    at,
    attempt,
    make_df,
    payload,
    quarantined,
    records,
    run_id,
    staged,
    values,
)
from tidegate import schemas
from tidegate.jobs.publish import publish_ready_windows
from tidegate.jobs.quarantine import expire_windows, recover, redrive, repair
from tidegate.plans.drills import SimulatedOutage, inject_failure
from tidegate.sources import layouts


def test_window_expires_only_when_all_rows_exceed_retention(spark, sandbox):
    now = at(0) + timedelta(days=3)
    rows = [
        quarantined("expired", 0, quarantined_at=at(0) - ONE_MICROSECOND),
        quarantined("on the limit", 1, quarantined_at=at(0)),
        quarantined("old, in a young window", 1, quarantined_at=at(-900)),
    ]
    quarantine = sandbox.warehouse(
        quarantine=make_df(spark, rows, schemas.QUARANTINED_EVENT)
    ).quarantine

    report_df = expire_windows(quarantine, now, 3)
    assert values(report_df, "job_run_id", "dropped") == [
        (run_id(0), True),
        (run_id(1), False),
    ]
    assert values(expire_windows(quarantine, now, 3), "dropped") == [False]
    assert values(quarantine.read(), "job_run_id") == [run_id(1)] * 2


@pytest.mark.parametrize(
    ("now", "days"), [(at(0).replace(tzinfo=None), 14), (at(0), -1)]
)
def test_retention_rejects_naive_datetime_or_negative_period(warehouse, now, days):
    with pytest.raises(ValueError):
        expire_windows(warehouse.quarantine, now, days)


def test_interrupted_redrive_does_not_lose_or_duplicate_rows(spark, sandbox):
    invalid_payload = payload(9, message=None)
    rows = [
        *map(
            quarantined,
            (payload(1), payload(2), payload(2), invalid_payload, invalid_payload),
        ),
        quarantined(payload(3), 1),
    ]
    warehouse = sandbox.warehouse(
        quarantine=make_df(spark, rows, schemas.QUARANTINED_EVENT),
        staging=make_df(spark, [staged(1)], schemas.STAGED_EVENT),
    )
    with pytest.raises(SimulatedOutage):
        redrive(
            replace(
                warehouse, quarantine=inject_failure(warehouse.quarantine, "overwrite")
            )
        )
    assert warehouse.quarantine.read().count() == 6

    assert values(redrive(warehouse), "released", "added_to_staging") == [
        (1, 0),
        (2, 0),
    ]
    assert values(redrive(warehouse), "released", "added_to_staging") == [(0, 0)]
    assert values(warehouse.staging.read(), "id", "job_run_id") == [
        (1, run_id(0)),
        (2, run_id(0)),
        (3, run_id(1)),
    ]
    (remaining_row,) = records(warehouse.quarantine.read())
    assert (remaining_row["data"], remaining_row["quarantined_at"]) == (
        invalid_payload,
        at(9),
    )
    assert "string_type" in remaining_row["validation_errors"]


def test_redrive_into_published_window_preserves_existing_rows(spark, sandbox):
    warehouse = sandbox.warehouse(
        quarantine=make_df(
            spark,
            [quarantined(payload(2)), quarantined(payload(3))],
            schemas.QUARANTINED_EVENT,
        ),
        prod=make_df(spark, [staged(1), staged(2)], schemas.STAGED_EVENT),
        statistics=make_df(spark, [attempt()], schemas.RUN_STATISTICS),
    )
    redrive(warehouse)
    publish_ready_windows(warehouse)
    assert values(warehouse.prod.read(), "id") == [1, 2, 3]


def test_redrive_can_be_limited_to_selected_windows(spark, sandbox):
    rows = [quarantined(payload(window), window) for window in range(2)]
    warehouse = sandbox.warehouse(
        quarantine=make_df(spark, rows, schemas.QUARANTINED_EVENT)
    )
    assert values(redrive(warehouse, [run_id(1)]), "job_run_id", "released") == [
        (run_id(1), 1)
    ]
    assert (
        warehouse.quarantine.partitions(),
        values(warehouse.staging.read(), "id"),
    ) == ({run_id(0)}, [1])


def test_repair_rerun_clears_window_with_no_repairable_rows(spark, sandbox):
    repaired = sandbox.table("repaired", layouts.REPAIRED_EVENTS)
    repairable_rows = [
        quarantined(payload(window, event_ts=ABSENT), window) for window in range(2)
    ]
    repair(make_df(spark, repairable_rows, schemas.QUARANTINED_EVENT), repaired)
    repair(make_df(spark, [quarantined("{", 0)], schemas.QUARANTINED_EVENT), repaired)
    assert values(repaired.read(), "id", "job_run_id") == [(1, run_id(1))]


def test_interrupted_recovery_publishes_rows_exactly_once(spark, sandbox):
    renamed_field_payload = payload(2, event_type=ABSENT, type="event_one")
    rows = [
        *map(
            quarantined, (renamed_field_payload, renamed_field_payload, payload(1), "{")
        ),
        quarantined(payload(5, message=""), 1),
    ]
    warehouse = sandbox.warehouse(
        quarantine=make_df(
            spark, [*rows, quarantined("[", 2)], schemas.QUARANTINED_EVENT
        ),
        prod=make_df(spark, [staged(1), staged(4, 1)], schemas.STAGED_EVENT),
        statistics=make_df(spark, [attempt(0), attempt(1)], schemas.RUN_STATISTICS),
    )
    unaffected_files = [
        file for file in warehouse.quarantine.read().inputFiles() if run_id(2) in file
    ]
    with pytest.raises(SimulatedOutage):
        recover(
            replace(
                warehouse, quarantine=inject_failure(warehouse.quarantine, "overwrite")
            )
        )

    result = values(recover(warehouse), "job_run_id", "recovered", "published")
    assert (
        result == [(run_id(0), 2, True), (run_id(1), 1, False)]
        and recover(warehouse).isEmpty()
    )
    assert (
        values(warehouse.prod.read(), "id"),
        values(warehouse.staging.read(), "id"),
    ) == ([1, 2, 4], [4, 5])
    assert sorted(records(warehouse.quarantine.read()), key=str) == [
        quarantined("[", 2),
        quarantined("{"),
    ]
    assert set(unaffected_files) < set(warehouse.quarantine.read().inputFiles())

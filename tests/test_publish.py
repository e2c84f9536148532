"""Tests for publishing and merging: idempotency, order independence and audit limits."""

from dataclasses import replace
from itertools import permutations

import pytest

from tests.helpers import (
    ONE_MICROSECOND,
    at,
    attempt,
    make_df,
    quarantined,
    run_id,
    staged,
    values,
)
from tidegate import schemas
from tidegate.jobs import merge, publish
from tidegate.operators.audit import AuditLimits
from tidegate.sources import layouts
from tidegate.sources.tables import UnsuitableTableError


def events(spark, rows):
    return make_df(spark, rows, schemas.STAGED_EVENT)


def test_publishes_only_ready_windows_that_pass_audit(spark, sandbox):
    passing, duplicate_ids, empty_message, reopened, never_run, not_staged = range(6)
    rows = [
        staged(window, window)
        for window in (passing, duplicate_ids, duplicate_ids, reopened, never_run)
    ]
    attempts = [
        attempt(window)
        for window in (passing, duplicate_ids, empty_message, reopened, not_staged)
    ]
    warehouse = sandbox.warehouse(
        staging=events(spark, [*rows, staged(2, empty_message, message="")]),
        prod=events(
            spark,
            [
                staged(90 + window, window)
                for window in (passing, duplicate_ids, not_staged)
            ],
        ),
        statistics=make_df(
            spark,
            [*attempts, attempt(reopened, "failed", created_at=at(20))],
            schemas.RUN_STATISTICS,
        ),
    )

    assert publish.publish_ready_windows(warehouse) == {run_id(passing)}
    assert publish.publish_ready_windows(warehouse) == set()
    assert values(warehouse.prod.read(), "id") == [0, 91, 95]
    assert values(warehouse.staging.read(), "id") == [1, 1, 2, 3, 4]

    assert publish.publish_ready_windows(
        warehouse, AuditLimits(min_distinct_id_ratio=0.5)
    ) == {run_id(duplicate_ids)}
    assert values(warehouse.prod.read(), "id") == [0, 1, 1, 95]


def test_promote_rejects_streamed_staging_table(sandbox, warehouse):
    streamed = sandbox.table("staging", layouts.EVENTS.streamed()).ensure()
    for tables in (warehouse, replace(warehouse, staging=streamed)):
        with pytest.raises(UnsuitableTableError):
            publish.promote(tables, [run_id(0)])


def test_drop_retry_duplicates_rewrites_only_affected_windows(spark, sandbox):
    retried = [staged(1), staged(1)]
    resent = [staged(2, 1), staged(2, 1, batch_id="b")]
    out_of_scope = [staged(3, 2)] * 2
    staging = sandbox.warehouse(
        staging=events(spark, [*retried, *resent, *out_of_scope])
    ).staging
    files_before = set(staging.read().inputFiles())

    assert publish.drop_retry_duplicates(staging, [run_id(0), run_id(1)]) == {run_id(0)}
    assert publish.drop_retry_duplicates(staging, [run_id(0), run_id(1)]) == set()
    assert values(staging.read(), "id") == [1, 2, 2, 3, 3]
    assert all(
        run_id(0) in file for file in files_before ^ set(staging.read().inputFiles())
    )


def test_new_payloads_are_inserted_once(spark, sandbox):
    prod = sandbox.warehouse(prod=events(spark, [staged(1, 5), staged(1, 5)])).prod
    staged_df = events(spark, [staged(1), staged(2, 1), staged(2), staged(2)])
    report_columns = ("job_run_id", "already_published", "inserted", "repeats_skipped")

    first_report_df, second_report_df = (
        publish.append_new_payloads(staged_df, prod) for _ in range(2)
    )
    assert values(first_report_df, *report_columns) == [
        (run_id(0), 1, 1, 1),
        (run_id(1), 0, 0, 1),
    ]
    assert values(second_report_df, *report_columns) == [
        (run_id(0), 3, 0, 0),
        (run_id(1), 1, 0, 0),
    ]
    assert values(prod.read(), "id", "job_run_id") == [
        (1, run_id(5)),
        (1, run_id(5)),
        (2, run_id(0)),
    ]


def test_upsert_keeps_latest_row_and_is_idempotent(spark, sandbox):
    table = sandbox.table("by_id", layouts.EVENTS_BY_ID)
    merge.merge_events(
        table,
        events(
            spark, [staged(event_id, message="stored") for event_id in (1, 2, -(2**63))]
        ),
    )
    updates_df = events(
        spark,
        [
            staged(1, -1, message="older"),
            staged(2, message="as new"),
            staged(3, message="new"),
        ],
    )
    expected = [(-(2**63), "stored"), (1, "stored"), (2, "as new"), (3, "new")]

    assert values(merge.upsert_events(table, updates_df), "id", "action") == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]
    assert values(table.read(), "id", "message") == expected
    merge.merge_events(table, updates_df)
    assert values(table.read(), "id", "message") == expected


def test_statistics_merge_is_order_independent_across_months(spark, sandbox):
    earlier = [attempt(0), attempt(100)]
    later = [
        attempt(0, window_start=at(100), created_at=at(200), rows_read=5),
        attempt(100, "failed"),
    ]
    for index, increments in enumerate(permutations([earlier, later])):
        table = sandbox.table(f"history_{index}", layouts.STATISTICS_HISTORY)
        for increment in (*increments, increments[0]):
            merge.merge_statistics(
                table, make_df(spark, increment, schemas.RUN_STATISTICS)
            )
        assert values(table.read(), "job_run_id", "status", "rows_read") == [
            (run_id(0), "success", 5),
            (run_id(100), "failed", 1),
        ]
        assert table.partitions() == {"202611"}


def test_older_increment_does_not_change_archive(spark, sandbox):
    archive = sandbox.table("archive", layouts.QUARANTINE_ARCHIVE)
    for row in (
        quarantined("x", quarantined_at=at(9) + ONE_MICROSECOND, batch_id="a"),
        quarantined("x", batch_id="b"),
    ):
        merge.archive_quarantine(
            archive, make_df(spark, [row], schemas.QUARANTINED_EVENT)
        )
    assert values(archive.read(), "batch_id") == ["a"]


def test_new_windows_are_archived_without_rewriting_month_partition(spark, sandbox):
    archive = sandbox.table("archive", layouts.QUARANTINE_ARCHIVE)
    merge.archive_quarantine(
        archive, make_df(spark, [quarantined("x", 0)], schemas.QUARANTINED_EVENT)
    )
    files_before = set(archive.read().inputFiles())
    merge.archive_quarantine(
        archive, make_df(spark, [quarantined("x", 1)] * 2, schemas.QUARANTINED_EVENT)
    )
    assert files_before < set(archive.read().inputFiles())

    merge.archive_quarantine(
        archive,
        make_df(
            spark, [quarantined("x", 1), quarantined("y", 1)], schemas.QUARANTINED_EVENT
        ),
    )
    assert values(archive.read(), "job_run_id", "data") == [
        (run_id(0), "x"),
        (run_id(1), "x"),
        (run_id(1), "y"),
    ]

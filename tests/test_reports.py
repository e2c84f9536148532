"""Test each report against hand-computed results on small datasets, including ties and boundary values."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.helpers import (
    ABSENT,
    START,
    ONE_MICROSECOND,
    at,
    attempt,
    envelope,
    make_df,
    payload,
    quarantined,
    run_id,
    sha256,
    staged,
    values,
)
from tidegate import schemas
from tidegate.contract import Field
from tidegate.functions.windows import Windows
from tidegate.models.contract_inference import infer_fields
from tidegate.operators.envelopes import deduplicate_retries, find_digest_mismatches
from tidegate.operators.run_state import (
    get_latest_attempts,
    find_windows_with_late_rows,
)
from tidegate.operators.window_requests import validate_requests
from tidegate.reports import (
    batches,
    ids,
    partitions,
    payloads,
    published,
    quarantine,
    reconciliation,
    runs,
)
from tidegate.reports import staged as audits

DAY = date(2026, 10, 31)
W0, W1, W2, W3 = map(run_id, range(4))


@pytest.fixture
def raw(spark):
    return lambda *rows: make_df(
        spark, [envelope(row) if isinstance(row, str) else row for row in rows]
    )


@pytest.fixture
def events(spark):
    return lambda *rows: make_df(spark, rows, schemas.STAGED_EVENT)


@pytest.fixture
def rejects(spark):
    return lambda *rows: make_df(spark, rows, schemas.QUARANTINED_EVENT)


@pytest.fixture
def attempts(spark):
    return lambda *rows: make_df(spark, rows, schemas.RUN_STATISTICS)


def collect_rows(report):
    return values(report, *report.columns)


def batch(batch_id, window, *event_ids):
    return [envelope(payload(event_id), at(window), batch_id) for event_id in event_ids]


def test_find_duplicate_ids(raw):
    conflict = envelope(payload(3, message=None), at(2), "c")
    assert collect_rows(
        ids.find_duplicate_ids(
            raw(*batch("a", 0, 1, 1, 2, 3, 4, "5", "5"), *batch("b", 1, 2), conflict)
        )
    ) == [
        (1, 2, 1, 1, "retry", at(0), at(0)),
        (2, 2, 1, 2, "resent", at(0), at(1)),
        (3, 2, 2, 2, "conflict", at(0), at(2)),
    ]


def test_first_arrivals(raw):
    invalid = envelope(payload(1, message=None), at(-1))
    report = ids.first_arrivals(
        raw(*batch("c", 0, 1), *batch("b", 0, 1), *batch("a", 1, 1, 2), invalid)
    )
    assert values(report, "id", "batch_id", "dropped_rows") == [
        (1, "b", 2),
        (2, "a", 0),
    ]


def test_find_sequence_gaps(raw):
    report = ids.find_sequence_gaps(
        raw(
            *batch("b", 0, -(2**63), 65535, 65536),
            *batch("a", 0, 65536, 65538, 2**63 - 1),
        )
    )
    assert collect_rows(report) == [
        (-(2**63) + 1, 65534, "b", "b"),
        (65537, 65537, "a", "a"),
        (65539, 2**63 - 2, "a", "a"),
    ]


def test_reused_ids(raw):
    report = ids.reused_ids(
        raw(*batch("c", 0, 1, 2, 2), *batch("d", 0, 2, 3), *batch("a", 1, 1, 3, 3, 4))
    )
    assert collect_rows(report) == [("a", 3, 2, 1, 3, 2), ("d", 2, 1, 2, 2, 1)]


def test_find_collision_groups(raw):
    chained_batches = [*batch("d", 0, 1, 2), *batch("c", 0, 2, 3), *batch("b", 0, 3)]
    report = ids.find_collision_groups(raw(*chained_batches, *batch("a", 0, None)))
    assert collect_rows(report) == [
        ("a", "a", 1, 0),
        ("b", "b", 3, 3),
        ("c", "b", 3, 3),
        ("d", "b", 3, 3),
    ]


def test_retry_deduplication_and_digest_mismatches(raw):
    valid_row = envelope("x")
    uppercase_hash_row = envelope("y") | {"hashed_json": sha256("y").upper()}
    raw_df = raw(
        valid_row,
        valid_row,
        valid_row | {"batch_id": "b"},
        uppercase_hash_row,
        uppercase_hash_row,
        envelope("z") | {"hashed_json": "0"},
    )
    assert values(deduplicate_retries(raw_df), "data", "copies") == [
        ("x", 1),
        ("x", 2),
        ("y", 2),
        ("z", 1),
    ]
    report = values(
        find_digest_mismatches(raw_df), "copies", "expected_hash", "case_only"
    )
    assert report == [(1, sha256("z"), False), (2, sha256("y"), True)]


def test_summarize_batches(raw):
    raw_df = raw(
        *[envelope("é", at(1) - ONE_MICROSECOND, "c")] * 2,
        envelope("xyz", at(1) - ONE_MICROSECOND, "b"),
        envelope("", at(1), "a"),
    )
    summary = batches.summarize_batches(raw_df)
    report = values(
        summary, "run_no", "batch_id", "job_run_id", "distinct_payloads", "data_bytes"
    )
    assert report == [(1, "b", W0, 1, 3), (2, "c", W0, 1, 4), (3, "a", W1, 1, 0)]


def test_count_defects(raw):
    two_defect_payload = payload(1, message=None, event_ts=ABSENT)
    renamed_payload = payload(1, event_type=ABSENT, type="x", user_id=4)
    defect_columns = (
        "not_object",
        "null_message",
        "missing_event_ts",
        "renamed_event_type",
        "extra_user_id",
        "duplicate_id",
    )
    report = batches.count_defects(
        raw(
            two_defect_payload,
            two_defect_payload,
            renamed_payload,
            payload(1),
            "[]",
            "{",
        )
    )
    assert values(report, "row_count", "retry_rows", *defect_columns) == [
        (6, 1, 2, 1, 1, 1, 1, 2)
    ]


def test_swapped_rows_fail_routing_check(raw, events, rejects):
    valid_payload = payload(1)
    invalid_payload = payload(2, message=None)
    result_columns = (
        "staged_rows",
        "quarantined_rows",
        "misplaced_rows",
        "missing_rows",
        "as_expected",
    )
    passing_report = batches.check_defect_routing(
        raw(valid_payload, invalid_payload, invalid_payload),
        events(staged(1)),
        rejects(quarantined(invalid_payload)),
    )
    swapped_dfs = events(staged(2, hashed_json=sha256(invalid_payload))), rejects(
        quarantined(valid_payload)
    )
    assert values(passing_report, *result_columns) == [(1, 1, 0, 0, True)]
    assert values(
        batches.check_defect_routing(
            raw(valid_payload, invalid_payload, invalid_payload), *swapped_dfs
        ),
        *result_columns,
    ) == [(1, 1, 2, 2, False)]


def test_check_event_timestamps(raw):
    timestamps = [
        "2026-10-31T15:20:00+01:00",
        (START - ONE_MICROSECOND).isoformat(),
        at(1).isoformat(),
        "2026-10-31T14:20:00",
        5,
    ]
    report = batches.check_event_timestamps(
        raw(payload(), *(payload(event_ts=ts) for ts in timestamps))
    )
    assert collect_rows(report) == [("a", 5, 1, 2, 1, 1, 5, 1)]


def test_trace_batch_lineage(raw, events, rejects):
    tables = (
        raw(*batch("b", 2, 1)),
        events(staged(1, 1), staged(2, 1)),
        rejects(quarantined("x")),
        events(staged(1, 1)),
    )
    assert collect_rows(batches.trace_batch_lineage(*tables)) == [
        ("a", at(0), 0, 2, 1, 1, [W0, W1]),
        ("b", at(2), 1, 0, 0, 0, []),
    ]


def test_explode_validation_errors(raw):
    invalid_payload = payload(5.0, event_ts=ABSENT, message=None)
    report = payloads.explode_validation_errors(
        raw(invalid_payload, invalid_payload, "5", "", payload())
    )
    assert values(report, "error_count", "error_no", "error_type", "field") == [
        (1, 1, "json_parse_error", ""),
        (1, 1, "model_type", ""),
        (3, 1, "int_type", "id"),
        (3, 2, "missing", "event_ts"),
        (3, 3, "string_type", "message"),
    ]


def test_summarize_extra_keys_by_window(raw):
    raw_df = raw(
        payload(x=1, X=None),
        envelope(payload(x=2), batch_id="b"),
        payload(),
        payload(),
        payload(None, y=1),
    )
    assert collect_rows(payloads.summarize_extra_keys_by_window(raw_df)) == [
        (W0, "X", 1, 1, 0.25),
        (W0, "x", 2, 2, 0.5),
    ]


def test_build_key_timeline(raw):
    integer_id_rows = [
        envelope('{"id": 1}', at(window), batch_id)
        for window, batch_id in [(1, "a"), (0, "c"), (0, "b")]
    ]
    raw_df = raw(*integer_id_rows, '{"id": 1.0}')
    assert collect_rows(payloads.build_key_timeline(raw_df)) == [
        ("id", "integer", 3, 3, at(0), at(1), "b", True),
        ("id", "number", 1, 1, at(0), at(0), "a", False),
    ]


def test_count_key_sets(raw):
    raw_df = raw(
        '{"z": null, "id": 1}',
        '{"id": 2, "z": 1, "z": null}',
        '{"id": 3, "z": null}',
        "{}",
        "[]",
    )
    report = payloads.count_key_sets(raw_df, (Field("id", "integer"),))
    assert collect_rows(report) == [
        ([], [], ["id"], 1, 1, 0.25),
        (["id", "z"], ["z"], [], 3, 1, 0.75),
    ]


def test_dry_run_contracts(raw):
    contracts = {
        "strict": (Field("a", "integer"), Field("b", "string")),
        "loose": (
            Field("a", "integer", nullable=True),
            Field("b", "string", required=False),
        ),
    }
    report = payloads.dry_run_contracts(
        raw('{"a": 1, "b": ""}', '{"a": null}', '{"a": 1, "b": null}', "7"), contracts
    )
    assert collect_rows(report) == [("loose", DAY, 2, 2, 2), ("strict", DAY, 1, 3, 4)]


def test_infer_contract_fields(raw):
    json_objects = (
        [{"a": 1, "b": "x"}] * 4 + [{"a": "x", "b": None}] * 4 + [{"a": None}, {}]
    )
    report = infer_fields(raw(*map(json.dumps, json_objects), "[]"))
    assert values(
        report,
        "field_name",
        "json_type",
        "presence_ratio",
        "null_ratio",
        "is_required",
        "is_nullable",
    ) == [
        ("a", "integer", 0.9, 1 / 9, True, True),
        ("b", "string", 0.8, 0.5, False, True),
    ]


def test_backlog_and_overdue_partitions(raw, events, rejects, attempts):
    rows_at_threshold = [staged(min(i, 8)) for i in range(10)]
    staging_df = events(
        *rows_at_threshold, staged(1, 1), staged(1, 1), staged(1, 2), staged(1, 3)
    )
    attempts_df = attempts(attempt(0), attempt(1), attempt(2), attempt(2, "failed"))
    prod_df = events(staged(1, 1))
    assert collect_rows(
        audits.summarize_backlog(
            staging_df, prod_df, attempts_df, at(4) - ONE_MICROSECOND
        )
    ) == [
        (W0, 10, 39, False, "publishable"),
        (W1, 2, 29, True, "audit_failed"),
        (W2, 1, 19, False, "run_failed"),
        (W3, 1, 9, False, "no_run"),
    ]

    quarantine_df = rejects(
        quarantined("x", 0, quarantined_at=at(9) - ONE_MICROSECOND), quarantined("x", 1)
    )
    tables = {
        "raw": raw(),
        "staging": staging_df,
        "quarantine": quarantine_df,
        "statistics": attempts_df,
        "prod": prod_df,
    }
    report = partitions.summarize_partitions(
        tables, at(9) + timedelta(days=3), timedelta(days=3), {"prod": {W0, W1}}
    )
    count_columns = (
        "partitions",
        "overdue_partitions",
        "held_back_partitions",
        "empty_partitions",
    )
    assert values(report, "table_name", *count_columns) == [
        ("prod", 2, 1, 0, 1),
        ("quarantine", 2, 1, 0, 0),
        ("staging", 4, 1, 3, 0),
        ("statistics", 1, 0, 0, 0),
    ]


def test_preview_changes(events):
    staging_df = events(staged(1), staged(1), staged(2), staged(4, 1), staged(5, 2))
    prod_df = events(
        staged(1), staged(3), staged(4, 1, processed_at=at(0)), staged(6, 3)
    )
    report = audits.preview_changes(staging_df, prod_df)
    assert collect_rows(report) == [
        (W0, 1, 2, 1, "changed"),
        (W1, 1, 0, 0, "same"),
        (W2, 0, 1, 0, "new"),
    ]


def test_find_ids_published_in_other_windows(events):
    resent_id, partly_resent_id, changed_id, same_window_id, new_id = range(5)
    original_rows = map(
        staged,
        (resent_id, resent_id, partly_resent_id, changed_id, same_window_id, new_id),
    )
    staging_df = events(*original_rows, staged(partly_resent_id, hashed_json="x"))
    other_window_rows = [
        staged(resent_id, 1),
        staged(partly_resent_id, 1),
        staged(changed_id, 2, hashed_json="x"),
    ]
    prod_df = events(*other_window_rows, staged(changed_id), staged(same_window_id))
    assert collect_rows(
        audits.find_ids_published_in_other_windows(staging_df, prod_df)
    ) == [(W0, 5, 3, 1, 2)]


def test_check_values(events):
    timestamps = [
        "2026-10-31T14:20:00Z",
        "2026-10-31T14:20:00+01:00",
        "2026-02-30T00:00:00Z",
    ]
    staging_df = events(
        *(staged(1, event_ts=ts) for ts in timestamps),
        staged(1, event_type="Event_One", event_ts=""),
    )
    assert collect_rows(audits.check_values(staging_df)) == [
        (W0, 4, 1, 2, 1, 1, ["Event_One"])
    ]


def test_compute_event_type_drift(events):
    def make_rows(window, event_types):
        return [staged(1, window, event_type=event_type) for event_type in event_types]

    staging_df = events(*make_rows(0, "aaab"), *make_rows(1, "ac"))
    assert collect_rows(
        audits.compute_event_type_drift(staging_df, events(*make_rows(2, "abaa")))
    ) == [(W0, 4, 0, 0), (W1, 2, 0.5, 1)]


def test_profile_columns(events):
    staging_df = events(
        *(staged(1, message=text) for text in ["", "éé", "éé", "zzz", "zzz"])
    )
    assert collect_rows(audits.profile_columns(staging_df, ["message"])) == [
        (W0, "message", 5, 1, 3, 0, 3, 2.0, "zzz", 2)
    ]


def test_count_hourly_events(events):
    other_type_row = staged(2, event_type="b", event_ts="2026-10-31T16:59:59+02:00")
    prod_df = events(
        staged(1),
        staged(1),
        staged(1, hashed_json="x"),
        staged(3),
        other_type_row,
        staged(4, event_ts="soon"),
    )
    hour = datetime(2026, 10, 31, 14, tzinfo=UTC)
    assert collect_rows(published.count_hourly_events(prod_df)) == [
        (hour, "b", 1, 1, 1, 0.25),
        (hour, "event_two", 4, 3, 2, 0.75),
    ]


def test_quarantine_error_summary_and_recurring_payloads(rejects):
    missing_field_errors = json.dumps(
        [{"type": "missing", "loc": [name]} for name in ("id", "message")]
    )
    recurring_rows = [
        quarantined("x", window, validation_errors=missing_field_errors)
        for window in (0, 0, 1)
    ]
    quarantine_df = rejects(
        *recurring_rows, *[quarantined("y", validation_errors="[{")] * 2
    )
    assert collect_rows(quarantine.summarize_errors(quarantine_df)) == [
        (DAY, "missing", "id", 3, 1, 1, 2),
        (DAY, "missing", "message", 3, 1, 1, 2),
        (DAY, "unreadable", "", 2, 1, 1, 1),
    ]
    recurring_df = quarantine.find_recurring_payloads(quarantine_df)
    assert values(recurring_df, "data", "windows", "row_count", "last_loaded_at") == [
        ("x", 2, 3, at(1))
    ]


def test_get_id_resolution_status(events, rejects):
    quarantine_df = rejects(
        *(quarantined(payload(event_id, message=None)) for event_id in (1, 2, 3))
    )
    report = quarantine.get_id_resolution_status(
        quarantine_df,
        events(staged(1, 1), staged(2, 2)),
        events(staged(1, 2), staged(3)),
    )
    states = values(report, "id", "resolved_at", "state")
    assert states == [(1, at(1), "published"), (2, at(2), "staged"), (3, None, "open")]


def test_latest_attempts_and_late_rows(raw, attempts):
    attempts_df = attempts(
        attempt(0),
        attempt(0),
        attempt(0, "failed"),
        attempt(1, "failed"),
        attempt(1, created_at=at(5)),
    )
    latest_attempts = values(
        get_latest_attempts(attempts_df), "job_run_id", "status", "attempts"
    )
    assert latest_attempts == [(W0, "failed", 2), (W1, "success", 2)]
    late_windows_df = find_windows_with_late_rows(
        raw(*batch("a", 0, 1, 2, 3), *batch("a", 1, 4), *batch("a", 2, 5)), attempts_df
    )
    assert values(late_windows_df, "job_run_id", "late_rows") == [(W0, 2)]


def test_summarize_daily_health(attempts):
    successes = [
        attempt(latency % 2, latency_seconds=float(latency))
        for latency in (*range(1, 21), 20)
    ]
    failures = [
        attempt(2, "failed", error_message=label, latency_seconds=99.0)
        for label in ("b", "a")
    ]
    assert collect_rows(
        runs.summarize_daily_health(attempts(*successes, *failures))
    ) == [(DAY, 22, 3, 2, "a", 10.0, 19.0)]


def test_find_unfinished_ranges(attempts):
    attempts_df = attempts(attempt(1, "failed"), attempt(2), attempt(9))
    report = runs.find_unfinished_ranges(attempts_df, Windows.between(at(0), at(4)))
    assert collect_rows(report) == [(at(0), at(2), 2, 1, 1), (at(3), at(4), 1, 1, 0)]


def test_compute_volume_trend(raw):
    raw_df = raw(
        *(
            envelope("", at(window))
            for window, row_count in enumerate([2, 3, 8])
            for _ in range(row_count)
        )
    )
    assert collect_rows(
        runs.compute_volume_trend(raw_df, Windows.between(at(0), at(4)), lookback=2)
    ) == [
        (W0, 2, 0, "unknown"),
        (W1, 3, 1, "normal"),
        (W2, 8, 2.5, "spike"),
        (W3, 0, 5.5, "drop"),
    ]


def test_roll_up_quality(raw):
    report = reconciliation.roll_up_quality(
        raw(payload(), "x", "x", envelope("x", at(1), "b"))
    )
    assert values(
        report,
        "level",
        "rows_read",
        "quarantined_rows",
        "collapsed_rows",
        "batches",
        "invalid_ratio",
    ) == [
        *[(level, 4, 2, 1, 2, 0.75) for level in ("day", "hour", "month")],
        ("window", 1, 1, 0, 1, 1),
        ("window", 3, 1, 1, 1, 2 / 3),
    ]


def test_reconcile_with_raw(raw, events, rejects):
    raw_df = raw(payload(1), payload(1), "x", "x", *batch("a", 1, 2))
    staging_df = events(staged(1), staged(9), staged(2, 1), staged(3, 2), staged(4, -1))
    report = reconciliation.reconcile_with_raw(
        raw_df, staging_df, rejects(*[quarantined("x")] * 3), since=W0
    )
    assert collect_rows(report) == [
        (W0, 1, 1, 0, 2, True),
        (W1, 0, 0, 0, 0, False),
        (W2, 0, 1, 0, 0, True),
    ]


def test_reconcile_with_statistics(events, rejects, attempts):
    attempts_df = attempts(
        attempt(0),
        attempt(0, "failed", created_at=at(5)),
        attempt(1),
        attempt(2, "failed"),
    )
    tables = (
        events(staged(1), staged(1, 2)),
        events(staged(1), staged(2), staged(1, 1)),
        rejects(quarantined("x", 1)),
    )
    assert collect_rows(
        reconciliation.reconcile_with_statistics(attempts_df, *tables)
    ) == [
        (W0, 1, 0, 1, 0, "match"),
        (W1, 1, 1, 1, 0, "mismatch"),
        (W2, 1, 0, None, None, "unreported"),
    ]


def test_window_request_rejection_reasons(spark):
    start = "2026-10-31T14:20:00"
    end = "2026-10-31T14:30:00"
    cases = [
        (f"{start}Z", "2026-10-31T20:00:00+05:30", None),
        (start, f"{end}Z", "naive_start"),
        (f"{start}Z", end, "naive_end"),
        (None, f"{end}Z", "unreadable_start"),
        (f"{start}Z", "later", "unreadable_end"),
        (f"{start}+00:05", f"{end}+00:05", "off_grid"),
        (f"{end}Z", f"{start}Z", "wrong_length"),
    ]
    bounds = [
        {"window_start": window_start, "window_end": window_end}
        for window_start, window_end, _ in cases
    ]
    requests_df = make_df(spark, bounds, schemas.WINDOW_REQUEST)
    assert [row.rejection for row in validate_requests(requests_df).collect()] == [
        reason for *_, reason in cases
    ]

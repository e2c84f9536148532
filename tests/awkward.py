"""A small snapshot of edge cases. All rows are synthetic test data, and the malformed text is intentional."""

from datetime import UTC, datetime, timedelta

from tests.helpers import (
    ABSENT,
    START,
    ONE_MICROSECOND,
    at,
    attempt,
    envelope,
    payload,
    quarantined,
    sha256,
    staged,
)
from tidegate.schemas import CONTRACT_FIELD

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'quote " slash / backslash \\',
    "\\u00E9 is not an escape, nor is \\\\u00E9",
    "\x00\x01\x08\t\n\x0b\x0c\r\x1f\x7f",
    "[brackets]",
    "caf\u00e9 \uabcdEF \U0001f30a \uffff \u2028",
    "ends in a backslash\\",
    "long " * 20_000,
]

EDGE_CASE_TIMESTAMPS = [
    "2026-10-31T14:20:00Z",
    "2026-10-31T19:50:00+05:30",
    "2026-10-31T14:20:00-00:00",
    "2026-10-31T14:19:59.999999+00:00",
    "2026-11-01T00:10:00.5+10:00",
    "2026-10-31T14:20:00.1234567Z",
    "2026-10-31T14:20:00",
    "2026-10-31 14:20:00+00:00",
    "2026-10-31T14:20:00Z\n",
    "2026-02-30T10:00:00Z",
    "2026-10-31T24:00:00Z",
    "2026-10-31T14:20:60Z",
    "2026-10-31T14:20:00+05:60",
    "2026-10-31T14:20:00z",
    "",
]

EDGE_CASE_PAYLOADS = [
    *(payload(i, message=text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *(
        payload(20 + i, event_ts=timestamp)
        for i, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
    ),
    *map(
        payload,
        (
            -(2**63),
            -(2**63) - 1,
            2**63 - 1,
            2**63,
            10**40,
            -1,
            65535,
            65536,
            65538,
            "5",
            5.0,
            True,
            None,
        ),
    ),
    payload().replace("7", "1e0", 1),
    payload().replace("7", "-0", 1),
    payload().replace("7", "07", 1),
    payload().replace('"id"', '"\\u0069d"'),
    payload().replace('"id"', '"ID"'),
    payload().replace("{", '{"id": "first", '),
    payload().replace("}", ', "message": null}'),
    payload().replace("}", ",}"),
    payload().replace('"', "'"),
    payload().replace("tide", "line\nbreak"),
    payload(score=float("nan")),
    payload(message=None),
    payload(message=12),
    payload(message={"text": "tide"}),
    payload(message=["tide"]),
    payload(event_ts=ABSENT),
    payload(event_ts=None),
    payload(event_type=ABSENT, type="event_one"),
    payload(event_type=ABSENT, type=3),
    payload(event_type=ABSENT, event_ts=ABSENT, type="event_one", user_id=4),
    payload(event_type=ABSENT, event_ts=ABSENT, message=None),
    payload(type="both"),
    payload(user_id=None),
    payload(
        **{
            "trace.id": 1,
            "": 2.5,
            "Z": [],
            "\U0001f30a": {"id": "inner"},
            "\uff5e": False,
        }
    ),
    *(
        f" \t\r\n{payload(90)}\n",
        payload() + " x",
        payload() * 2,
        payload() + "]",
        payload() + ",1",
        payload()[:-9],
    ),
    *("", " ", "plain text", "null", "5", '"text"', "[]", f"[{payload()}]", "{}", "[1"),
]

_LOAD_TIMES = [
    START,
    at(1) - ONE_MICROSECOND,
    at(1),
    START - ONE_MICROSECOND,
    at(58) - ONE_MICROSECOND,
    at(58),
    at(-79),
    at(-500),
    at(900),
]
_DEFECT_COUNTS = ["0", "1", "3", "ALL", "aLl", None, "9" * 30, "007"]
_NOVEMBER = datetime(2026, 11, 2, tzinfo=UTC)
_RETENTION_CUTOFF = _NOVEMBER - timedelta(days=14)


def _raw_events():
    batches = [(loaded_at, f"batch-{i}") for i, loaded_at in enumerate(_LOAD_TIMES)]
    base_events = [
        envelope(data, *batches[i % len(batches)])
        for i, data in enumerate(EDGE_CASE_PAYLOADS)
    ]
    redelivered = [
        envelope(data, START + ONE_MICROSECOND, "Resent") for data in EDGE_CASE_PAYLOADS
    ]
    overlapping = [
        envelope(payload(500 + i + offset), at(3), f"chain-{i * 7 % 9}")
        for i in range(9)
        for offset in (0, 1)
    ]
    hash_mismatches = [
        envelope(payload(600)) | {"hashed_json": sha256(payload(600)).upper()},
        envelope(payload(600)) | {"hashed_json": "wrong"},
    ]
    return [
        *base_events,
        *base_events[::4],
        *redelivered,
        *overlapping,
        *hash_mismatches,
        envelope("no id here", at(5), "idless"),
    ]


def _staged_events():
    edge_case_rows = [
        *(staged(100 + i, -2, message=text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *(
            staged(200 + i, -3, event_ts=timestamp)
            for i, timestamp in enumerate(EDGE_CASE_TIMESTAMPS)
        ),
        *(
            staged(300, -3, event_ts=f"{day}T12:00:00Z")
            for day in ("0001-01-02", "1582-10-10", "9999-12-30")
        ),
        *(
            staged(1, -3, event_type=event_type)
            for event_type in ("", "EVENT_ONE", "\U0001f30a", "\uff5e")
        ),
    ]
    boundary_rows = [staged(max(i, 2), -4, message="x" * i) for i in range(20)]
    return [
        *edge_case_rows,
        *boundary_rows,
        staged(7),
        staged(7),
        staged(7, 4),
        staged(8, -73),
        staged(2**63 - 1, 2),
    ]


def _quarantined_events():
    stored_errors = [
        "",
        "[]",
        "{}",
        "[1, null]",
        '[{"type": 5, "loc": "id"}]',
        '[{"type": "x", "loc": [0]}] tail',
    ]
    rows = [quarantined(data, -(i % 3)) for i, data in enumerate(EDGE_CASE_PAYLOADS)]
    return [
        *rows,
        *rows[::5],
        *(
            quarantined("again", -i, validation_errors=text)
            for i, text in enumerate(stored_errors)
        ),
        quarantined("moves month", -7, quarantined_at=at(-2000)),
        quarantined("moves month", -7, loaded_at=_NOVEMBER),
        quarantined("stays", -8, quarantined_at=_RETENTION_CUTOFF),
        quarantined(
            "stays along", -8, quarantined_at=_RETENTION_CUTOFF - timedelta(days=9)
        ),
        quarantined("expires", -9, quarantined_at=_RETENTION_CUTOFF - ONE_MICROSECOND),
        quarantined(payload(70), -10),
    ]


def _attempts():
    return [
        *(
            attempt(window, latency_seconds=abs(window) / 4)
            for window in (-900, -899, -5, -4, -4, -3, -2, 0, 1, 3)
        ),
        attempt(-2, "failed"),
        attempt(3, "failed", created_at=at(50), error_message=None),
        attempt(-4, "failed", created_at=at(-10), error_message="read_failed"),
        attempt(4, "running"),
        attempt(-5000, created_at=at(-5000)),
        attempt(-5000, created_at=at(0), window_start=_NOVEMBER),
    ]


def _load_requests():
    defect_names = (
        "null_message",
        "duplicate_id",
        "extra_user_id",
        "missing_event_ts",
        "rename_event_type",
    )
    requests = [
        {
            "batch_id": f"run-{i}",
            "run_ts": _NOVEMBER + timedelta(hours=5 - i // 2, microseconds=i % 3),
        }
        | {
            name: _DEFECT_COUNTS[(i + offset) % len(_DEFECT_COUNTS)]
            for offset, name in enumerate(defect_names)
        }
        for i in range(8)
    ]
    invalid_counts = enumerate(("", "-1", "2.5", " 1", "1\n", "\u0663"), start=8)
    return [
        *requests,
        *(
            requests[0] | {"batch_id": f"run-{i}", "null_message": text}
            for i, text in invalid_counts
        ),
    ]


def _pending_records():
    batch_ids = [f"run-{i}" for i in (0, 1, 2, 3, 4, 5, 8, 9, 13, 99)] * 5 + ["run-6"]
    return [
        {
            "record_no": 500 - 3 * i,
            "batch_id": batch_id,
            "event_type": "event_one",
            "message": EDGE_CASE_TEXTS[i % 9],
        }
        for i, batch_id in enumerate(batch_ids)
    ]


def _window_requests():
    bounds = [
        *(
            (start, "2026-10-31T14:30:00+00:00")
            for start in (*EDGE_CASE_TIMESTAMPS, None)
        ),
        *(
            ("2026-10-31T14:20:00Z", end)
            for end in (None, "2026-10-31T14:10:00Z", "2026-10-31T14:40:00Z")
        ),
        ("2026-10-31T14:21:30Z", "2026-10-31T14:31:30Z"),
        ("2020-01-01T05:45:00+05:45", "2019-12-31T19:10:00-05:00"),
    ]
    return [
        {
            "request_id": i,
            "window_start": start,
            "window_end": end,
            "requested_at": START,
        }
        for i, (start, end) in enumerate(bounds)
    ]


def _contract_fields():
    fields = [
        ("dotted", "trace.id", "integer", True, False),
        ("loose", "message", "string", False, True),
        ("loose", "id", "integer", False, False),
        ("unknown_type", "", "number", False, True),
    ]
    return [dict(zip(CONTRACT_FIELD.names, row)) for row in fields]


def build_edge_case_tables():
    """Return the snapshot's rows, keyed by table name."""
    staged_events = _staged_events()
    return {
        "raw_events": _raw_events(),
        "stg_events": staged_events,
        "prod_events": [
            *staged_events[::3],
            staged(7, 6),
            staged(3, -20, hashed_json="other"),
            staged(999, -4),
        ],
        "quarantine_events": _quarantined_events(),
        "run_stats": _attempts(),
        "load_requests": _load_requests(),
        "pending_records": _pending_records(),
        "window_requests": _window_requests(),
        "contract_fields": _contract_fields(),
    }

"""Tests for window IDs, window sets and UTC arithmetic."""

from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from tests.awkward import EDGE_CASE_TIMESTAMPS
from tests.helpers import START, ONE_MICROSECOND, at, make_df, records, run_id, values
from tidegate.functions.instants import (
    format_iso_timestamp,
    month_start,
    parse_iso_timestamp,
    utc_date,
    year_month,
)
from tidegate.functions.literals import is_in
from tidegate.functions.windows import (
    Windows,
    derive_job_run_id,
    job_run_id,
    slot_id,
    timestamp_to_slot,
)
from tidegate.schemas import INSTANT, TEXT, schema

TIMESTAMPS = [
    START,
    at(1) - ONE_MICROSECOND,
    datetime(2026, 10, 31, 23, 59, 59, 120, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    # This wall-clock time does not exist in the test session's time zone.
    datetime(2026, 9, 27, 3, 0, tzinfo=UTC),
]


def test_job_run_id_uses_utc_minute_in_any_timezone():
    nepal_tz = timezone(timedelta(hours=5, minutes=45))
    assert (
        derive_job_run_id(START)
        == derive_job_run_id(START.astimezone(nepal_tz))
        == "w202610311420"
    )
    assert derive_job_run_id(START + timedelta(seconds=119)) == "w202610311421"


def test_rejects_naive_datetime():
    with pytest.raises(ValueError, match="timezone-aware"):
        derive_job_run_id(datetime(2026, 10, 31, 14, 20))


@pytest.mark.parametrize(
    ("start", "end", "complaint"),
    [
        (START + ONE_MICROSECOND, at(1), "boundary"),
        (START, at(1) - ONE_MICROSECOND, "boundary"),
        (START, START, "not after"),
        (START, at(1).replace(tzinfo=None), "timezone-aware"),
    ],
)
def test_rejects_invalid_bounds(start, end, complaint):
    with pytest.raises(ValueError, match=complaint):
        Windows.between(start, end)


def test_window_sets():
    windows = (
        Windows.between(START, at(4)) - Windows.named([run_id(1)])
    ) | Windows.single(at(58), at(59))
    assert windows.ids == set(map(run_id, (0, 2, 3, 58)))
    assert windows.spans() == [(at(0), at(1)), (at(2), at(4)), (at(58), at(59))]
    assert (windows.months, windows.days) == (
        {"202610", "202611"},
        {"20261031", "20261101"},
    )
    assert [len(chunk) for chunk in windows.split(3)] == [3, 1]


def test_column_expressions_match_python(spark):
    df = make_df(
        spark, [{"t": timestamp} for timestamp in TIMESTAMPS], schema(t=INSTANT)
    )
    columns = (
        job_run_id("t"),
        slot_id(timestamp_to_slot("t")),
        format_iso_timestamp("t"),
        year_month("t"),
        utc_date("t"),
    )
    assert [
        tuple(row.values()) for row in records(df.select(*columns, month_start("t")))
    ] == [
        (
            derive_job_run_id(t),
            derive_job_run_id(t)[:-1] + "0",
            t.isoformat(),
            f"{t:%Y%m}",
            date(t.year, t.month, t.day),
            datetime(t.year, t.month, 1, tzinfo=UTC),
        )
        for t in TIMESTAMPS
    ]


def test_parses_only_valid_timestamps_with_timezone(spark):
    df = make_df(
        spark,
        [{"text": text} for text in (*EDGE_CASE_TIMESTAMPS, None)],
        schema(text=TEXT),
    )
    parsed = [
        row["t"]
        for row in records(df.select(parse_iso_timestamp(col("text")).alias("t")))
    ]
    assert parsed[:5] == [
        START,
        START,
        START,
        START - ONE_MICROSECOND,
        at(-1) + timedelta(seconds=0.5),
    ]
    assert set(parsed[5:]) == {None}


def test_is_in_treats_values_as_literals(spark):
    special_values = ["it's", "back\\slash", "${spark.app.name}", "') OR ('1' = '1"]
    df = make_df(
        spark,
        [{"text": text} for text in (*special_values, "other")],
        schema(text=TEXT),
    )
    assert values(df.filter(is_in("text", special_values)), "text") == sorted(
        special_values
    )
    assert df.filter(is_in("text", [])).isEmpty()

"""Builders for synthetic test rows, and pure-Python reference implementations to check Spark results against."""

import hashlib
import json
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tidegate import schemas
from tidegate.sources.snapshot import SNAPSHOT_SCHEMAS

START = datetime(2026, 10, 31, 14, 20, tzinfo=UTC)
TEN_MINUTES = timedelta(minutes=10)
ONE_MICROSECOND = timedelta(microseconds=1)
ABSENT = object()
FIELDS = ("id", "event_type", "event_ts", "message")


def at(window):
    """Return the start time for a window index, where window 0 begins at ``START``."""
    return START + window * TEN_MINUTES


def run_id(window):
    return f"w{at(window):%Y%m%d%H%M}"


def payload(event_id=7, **changes):
    record = {
        "id": event_id,
        "event_type": "event_two",
        "event_ts": START.isoformat(),
        "message": "tide",
    } | changes
    return json.dumps(
        {key: value for key, value in record.items() if value is not ABSENT}
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def envelope(data, loaded_at=START, batch_id="a"):
    return {
        "batch_id": batch_id,
        "data": data,
        "hashed_json": sha256(data),
        "loaded_at": loaded_at,
    }


def staged(event_id, window=0, **changes):
    lineage = {
        "hashed_json": sha256(payload(event_id)),
        "batch_id": "a",
        "source_loaded_at": at(window),
    }
    return (
        json.loads(payload(event_id))
        | lineage
        | {"job_run_id": run_id(window), "processed_at": at(9)}
        | changes
    )


def quarantined(data, window=0, **changes):
    error_info = {
        "validation_errors": '[{"type": "old_rule", "loc": []}]',
        "error_count": 1,
        "quarantined_at": at(9),
    }
    return (
        envelope(data, at(window))
        | {"job_run_id": run_id(window)}
        | error_info
        | changes
    )


def attempt(window=0, status="success", **changes):
    timestamps = dict.fromkeys(
        ("window_end", "run_started_at", "run_completed_at", "created_at"),
        at(window + 1),
    )
    counts = {
        "rows_read": 1,
        "rows_written_staging": 1,
        "rows_quarantined": 0,
        "unexpected_columns": [],
    }
    outcome = {
        "latency_seconds": 1.0,
        "status": status,
        "error_message": None if status == "success" else "unknown",
    }
    run_keys = {
        "job_run_id": run_id(window),
        "source_table": "raw.raw_events",
        "window_start": at(window),
    }
    return run_keys | timestamps | counts | outcome | changes


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema=schemas.ENVELOPE):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema=schemas.ENVELOPE):
    pq.write_table(make_arrow_table(rows, schema), path)


def write_snapshot(snapshot_dir, tables):
    """Write a Parquet snapshot and return its path. Tables missing from ``tables`` are written empty."""
    for table, schema in SNAPSHOT_SCHEMAS.items():
        write_parquet(snapshot_dir / f"{table}.parquet", tables.get(table, []), schema)
    return str(snapshot_dir)


def records(df):
    """Collect a DataFrame as a list of dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Return the sorted values of a single column, or sorted tuples for multiple columns."""
    tuples = sorted(tuple(row.values()) for row in records(df.select(*columns)))
    return [value for (value,) in tuples] if len(columns) == 1 else tuples


def get_formatted_plan(df):
    """Return the ``explain("formatted")`` output without capturing stdout, which other threads share."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@dataclass
class DataFrameSource:
    rows: DataFrame
    name: str = "raw.raw_events"

    def read(self):
        return self.rows


def make_raw_source(spark, envelopes):
    return DataFrameSource(make_df(spark, envelopes))


def expected_verdict(data):
    """Validate a payload and return the parsed record (or ``None``) with its ``(type, field)`` errors."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(data, parse_constant=reject_constant)
    except ValueError:
        return None, [("json_parse_error", "")]
    if not isinstance(record, dict):
        return None, [("model_type", "")]
    errors = []
    for name in FIELDS:
        if name not in record:
            errors.append(("missing", name))
        elif name == "id" and not (
            type(record[name]) is int and -(2**63) <= record[name] < 2**63
        ):
            errors.append(("int_type", name))
        elif name != "id" and not isinstance(record[name], str):
            errors.append(("string_type", name))
    return record, errors

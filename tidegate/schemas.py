"""Explicit schemas for all tables. Reads never rely on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
INSTANT = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def key_first_columns(table_schema: StructType, *key_columns: str) -> list[str]:
    """Return the schema's column names with the key columns first."""
    return [
        *key_columns,
        *(name for name in table_schema.names if name not in key_columns),
    ]


ENVELOPE = schema(batch_id=TEXT, data=TEXT, hashed_json=TEXT, loaded_at=INSTANT)

EVENT = schema(
    id=LONG,
    event_type=TEXT,
    event_ts=TEXT,
    message=TEXT,
    hashed_json=TEXT,
    batch_id=TEXT,
    source_loaded_at=INSTANT,
)

STAGED_EVENT = StructType([*EVENT, *schema(job_run_id=TEXT, processed_at=INSTANT)])

TYPED_EVENT = schema(
    id=LONG,
    event_type=TEXT,
    event_ts=TEXT,
    event_time=INSTANT,
    event_date=DateType(),
    message=TEXT,
    hashed_json=TEXT,
    job_run_id=TEXT,
)

QUARANTINED_EVENT = StructType(
    [
        *ENVELOPE,
        *schema(
            job_run_id=TEXT,
            validation_errors=TEXT,
            error_count=IntegerType(),
            quarantined_at=INSTANT,
        ),
    ]
)

RUN_STATISTICS = schema(
    job_run_id=TEXT,
    source_table=TEXT,
    window_start=INSTANT,
    window_end=INSTANT,
    run_started_at=INSTANT,
    run_completed_at=INSTANT,
    latency_seconds=DoubleType(),
    rows_read=LONG,
    rows_written_staging=LONG,
    rows_quarantined=LONG,
    unexpected_columns=ArrayType(TEXT),
    status=TEXT,
    error_message=TEXT,
    created_at=INSTANT,
)

LOAD_REQUEST = schema(
    batch_id=TEXT,
    run_ts=INSTANT,
    null_message=TEXT,
    duplicate_id=TEXT,
    extra_user_id=TEXT,
    missing_event_ts=TEXT,
    rename_event_type=TEXT,
)

PENDING_RECORD = schema(record_no=LONG, batch_id=TEXT, event_type=TEXT, message=TEXT)

WINDOW_REQUEST = schema(
    request_id=LONG, window_start=TEXT, window_end=TEXT, requested_at=INSTANT
)

CONTRACT_FIELD = schema(
    contract_name=TEXT,
    field_name=TEXT,
    json_type=TEXT,
    is_required=BooleanType(),
    is_nullable=BooleanType(),
)

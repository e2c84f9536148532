"""Consumer-facing tables, updated incrementally from the envelope stream."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidegate import schemas
from tidegate.functions.instants import utc_digits
from tidegate.functions.windows import Windows
from tidegate.operators.groups import without
from tidegate.operators.routing import select_valid_events
from tidegate.sources.layouts import EVENTS_BY_ID, Layout
from tidegate.sources.pieces import SegmentedTable
from tidegate.sources.raw import scan_windows
from tidegate.streaming.micro_batches import (
    StreamConfig,
    write_micro_batch,
    read_prior_micro_batches,
)

DEDUPLICATED_ENVELOPES = Layout(
    schemas.ENVELOPE,
    "ymd",
    ("loaded_at", "batch_id"),
    derive=lambda: utc_digits("loaded_at", 8),
    per_micro_batch=True,
)

LATEST_EVENTS = replace(
    EVENTS_BY_ID, precedence=("source_loaded_at", "hashed_json", "batch_id")
)


def drop_retries_stream(
    envelopes: DataFrame, first_arrivals: SegmentedTable, schedule: StreamConfig
) -> StreamingQuery:
    """Deduplicate the envelope stream into a table with layout :data:`DEDUPLICATED_ENVELOPES`.

    Duplicates share a load time, so each micro-batch is compared only with the stored rows of its own windows.
    Payloads are compared by hash to avoid reading the stored text.
    """
    first_arrivals.ensure()
    dedup_keys = ["hashed_json", "batch_id", "loaded_at"]

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        windows = Windows.holding(batch_df)
        existing_df = scan_windows(
            read_prior_micro_batches(first_arrivals, windows.days, batch_number),
            windows,
        )
        new_df = without(batch_df.dropDuplicates(dedup_keys), existing_df, dedup_keys)
        # A micro-batch spans few days, so the write can reuse the deduplication shuffle.
        write_micro_batch(first_arrivals, new_df, batch_number, clustered=True)

    return schedule.start(envelopes.select(*schemas.ENVELOPE.names), process_batch)


def latest_events_stream(
    envelopes: DataFrame, events_by_id: SegmentedTable, schedule: StreamConfig
) -> StreamingQuery:
    """Maintain the most recently loaded valid event per ID in a table with layout :data:`LATEST_EVENTS`.

    The result is independent of arrival order. Each micro-batch writes only its own rows.
    """
    return schedule.start(
        select_valid_events(envelopes),
        partial(write_micro_batch, events_by_id.ensure()),
    )

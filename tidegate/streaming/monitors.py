"""Envelope stream monitoring: running statistics per window and alerts on undeclared keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tidegate.functions.instants import year_month
from tidegate.functions.literals import is_in
from tidegate.functions.windows import Windows, window_bounds
from tidegate.jobs.merge import merge_by_key
from tidegate.operators.routing import (
    findings,
    merge_finding_counts,
    route,
    window_counts,
    count_findings_by_window,
)
from tidegate.operators.validation import validate
from tidegate.schemas import INSTANT, LONG, TEXT, schema
from tidegate.session import cached
from tidegate.sources.layouts import Layout
from tidegate.sources.pieces import SegmentedTable
from tidegate.sources.tables import ReplaceableTable, partition_values
from tidegate.streaming.micro_batches import StreamConfig, write_micro_batch

_ALERT_BUCKETS = 16

PARTIAL_COUNTS = Layout(
    schema(job_run_id=TEXT, bad_hash=TEXT, key_name=TEXT, row_count=LONG),
    "ymd",
    ("job_run_id",),
    derive=lambda: substring("job_run_id", 2, 8),
    cluster=lambda: col("job_run_id"),
    per_micro_batch=True,
)

LIVE_STATISTICS = Layout(
    schema(
        job_run_id=TEXT,
        window_start=INSTANT,
        rows_read=LONG,
        valid_rows=LONG,
        rows_quarantined=LONG,
        unexpected_columns=ArrayType(TEXT),
    ),
    "ym",
    ("job_run_id",),
    derive=lambda: year_month("window_start"),
)

KEY_ALERTS = Layout(
    schema(key_name=TEXT, first_loaded_at=INSTANT, first_batch_id=TEXT, row_count=LONG),
    "key_bucket",
    ("key_name",),
    derive=lambda: pmod(xxhash64("key_name"), lit(_ALERT_BUCKETS)).cast("string"),
)


def update_running_counts(
    findings_df: DataFrame, counts_table: SegmentedTable, batch_number: int
) -> DataFrame:
    """Write a micro-batch's partial counts and return totals across all micro-batches for the affected windows."""
    with cached(count_findings_by_window(findings_df)) as batch_counts_df:
        windows = Windows.named(partition_values(batch_counts_df))
        write_micro_batch(counts_table, batch_counts_df, batch_number)
    return window_counts(
        merge_finding_counts(
            counts_table.read(windows.days).filter(is_in("job_run_id", windows.ids))
        )
    )


def window_statistics_stream(
    envelopes: DataFrame,
    statistics: ReplaceableTable,
    counts_table: SegmentedTable,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Maintain one up-to-date row per window in ``statistics`` (layout :data:`LIVE_STATISTICS`).

    Distinct counts are not additive, so each micro-batch writes a small set of partial counts to ``counts_table``
    (layout :data:`PARTIAL_COUNTS`), and the affected windows are re-aggregated from all their partial counts.
    """
    statistics.ensure()

    def process_batch(findings_df: DataFrame, batch_number: int) -> None:
        counts_df = update_running_counts(findings_df, counts_table, batch_number)
        updates_df = counts_df.withColumns(
            {**window_bounds("job_run_id"), "valid_rows": col("rows_written_staging")}
        )
        # Counts never decrease, so the row with the highest rows_read is the latest.
        merge_by_key(statistics, updates_df, ["job_run_id"], [desc("rows_read")])

    return schedule.start(findings(route(envelopes)), process_batch)


def new_key_alerts_stream(
    envelopes: DataFrame, alerts: ReplaceableTable, schedule: StreamConfig
) -> StreamingQuery:
    """Upsert one row into ``alerts`` (layout :data:`KEY_ALERTS`) for each undeclared key found in valid rows.

    The running totals need only one small row per key, so they are kept in Spark's state store.
    """
    alerts.ensure()
    first_seen = F.min(struct("loaded_at", "batch_id"))
    key_stats_df = (
        validate(envelopes)
        .select("loaded_at", "batch_id", explode("extra_keys").alias("key_name"))
        .groupBy("key_name")
        .agg(
            first_seen["loaded_at"].alias("first_loaded_at"),
            first_seen["batch_id"].alias("first_batch_id"),
            count("*").alias("row_count"),
        )
    )

    def process_batch(updates_df: DataFrame, _batch_number: int) -> None:
        merge_by_key(alerts, updates_df, ["key_name"], [desc("row_count")])

    return schedule.start(key_stats_df, process_batch, mode="update")

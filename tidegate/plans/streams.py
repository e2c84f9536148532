"""Streaming jobs that run until all of a snapshot's files are processed. Each returns the stream's stored output."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tidegate import schemas
from tidegate.functions.literals import is_in
from tidegate.jobs.housekeeping import compact_tables
from tidegate.operators.groups import count_rows_per_table
from tidegate.plans.drills import SimulatedOutage, inject_failure
from tidegate.session import checkpoint_rows
from tidegate.sources import layouts
from tidegate.sources.pieces import SegmentedTable
from tidegate.sources.sandbox import Sandbox
from tidegate.sources.snapshot import read_snapshot, snapshot_source
from tidegate.streaming import consumers, monitors
from tidegate.streaming.micro_batches import StreamConfig
from tidegate.streaming.staging import (
    for_streaming,
    publish_stream,
    quarantine_stream,
    raw_to_prod_stream,
    stage_stream,
)

# Number of increments the input is split into by the plans that simulate late data and restarts.
ARRIVALS = 3


def stream_stage_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream envelopes into staging and quarantine, and return the staging table."""
    envelopes, sandbox, config = _set_up_stream(spark, snapshot_dir, "raw_events")
    staging = sandbox.table("staging", layouts.EVENTS.streamed())
    quarantine = sandbox.table("quarantine", layouts.QUARANTINE.streamed())
    stage_stream(envelopes, staging, quarantine, config).awaitTermination()
    return staging.read().select(*schemas.EVENT.names, "job_run_id")


def stream_quarantine(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stream invalid envelopes into quarantine, and return the quarantine table."""
    envelopes, sandbox, config = _set_up_stream(spark, snapshot_dir, "raw_events")
    quarantine = sandbox.table("quarantine", layouts.QUARANTINE.streamed())
    quarantine_stream(envelopes, quarantine, config).awaitTermination()
    return quarantine.read().select(
        "job_run_id", "hashed_json", "batch_id", "data", "loaded_at", "error_count"
    )


def stream_window_stats(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Incrementally update per-window statistics as envelopes arrive, and return the statistics."""
    envelopes, sandbox, config = _set_up_stream(spark, snapshot_dir, "raw_events")
    statistics = sandbox.table("live_statistics", monitors.LIVE_STATISTICS)
    partial_counts = sandbox.table("tallies", monitors.PARTIAL_COUNTS)
    monitors.window_statistics_stream(
        envelopes, statistics, partial_counts, config
    ).awaitTermination()
    return statistics.read().select(*statistics.layout.schema.names)


def stream_retry_dedup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Drop retry duplicates from the stream, and return the deduplicated envelopes."""
    envelopes, sandbox, config = _set_up_stream(spark, snapshot_dir, "raw_events")
    deduplicated = sandbox.table("first_arrivals", consumers.DEDUPLICATED_ENVELOPES)
    consumers.drop_retries_stream(envelopes, deduplicated, config).awaitTermination()
    return deduplicated.read().select(*schemas.ENVELOPE.names)


def stream_upsert_by_id(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert valid events by id, and return the latest event for each id."""
    envelopes, sandbox, config = _set_up_stream(spark, snapshot_dir, "raw_events")
    events = sandbox.table("events_by_id", consumers.LATEST_EVENTS)
    consumers.latest_events_stream(envelopes, events, config).awaitTermination()
    return events.read().select(*schemas.EVENT.names)


def stream_new_key_alerts(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write an alert the first time each undeclared key appears, and return the alerts."""
    envelopes, sandbox, config = _set_up_stream(spark, snapshot_dir, "raw_events")
    alerts = sandbox.table("key_alerts", monitors.KEY_ALERTS)
    monitors.new_key_alerts_stream(envelopes, alerts, config).awaitTermination()
    return alerts.read().select(*alerts.layout.schema.names)


def stream_publish_on_success(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish windows as their success records arrive, and return each window's publish status and row counts."""
    statistics, sandbox, config = _set_up_stream(spark, snapshot_dir, "run_stats")
    warehouse = sandbox.restore(snapshot_dir, "staging", "prod")
    pending_partitions = warehouse.staging.partitions()
    publish_stream(statistics, warehouse, config).awaitTermination()
    is_published = is_in(
        "job_run_id", pending_partitions - warehouse.staging.partitions()
    )
    counts = count_rows_per_table(
        "job_run_id",
        staging_rows=warehouse.staging.read(),
        prod_rows=warehouse.prod.read(),
    )
    return counts.select(
        "job_run_id", is_published.alias("published"), "staging_rows", "prod_rows"
    )


def stream_raw_to_prod(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stage, audit and publish envelopes in several increments, and return each window's outcome and row counts."""
    sandbox = Sandbox(spark)
    warehouse = for_streaming(sandbox.warehouse())
    config = StreamConfig(sandbox.progress_folder)
    for source in sandbox.arrivals(
        read_snapshot(spark, snapshot_dir, "raw_events"), ARRIVALS
    ):
        raw_to_prod_stream(source.stream(), warehouse, config).awaitTermination()
    counts = count_rows_per_table(
        "job_run_id",
        prod_rows=warehouse.prod.read(),
        staging_rows=warehouse.staging.read(),
        quarantine_rows=warehouse.quarantine.read(),
    )
    passed = (col("prod_rows") > 0) & (col("staging_rows") == 0)
    prod_rows = when(passed, col("prod_rows")).alias("prod_rows")
    return counts.select(
        "job_run_id",
        passed.alias("passed"),
        prod_rows,
        "staging_rows",
        "quarantine_rows",
    )


def compact_streamed_tables(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compact the streamed staging and quarantine tables, and return storage metrics per window.

    A simulated outage interrupts a first compaction before the last increment. A second one runs to completion.
    """
    sandbox = Sandbox(spark)
    config = StreamConfig(sandbox.progress_folder)
    table_layouts = {
        "staging": layouts.EVENTS.streamed(),
        "quarantine": layouts.QUARANTINE.streamed(),
    }
    tables = {
        name: sandbox.table(name, layout) for name, layout in table_layouts.items()
    }
    for i, source in enumerate(
        sandbox.arrivals(read_snapshot(spark, snapshot_dir, "raw_events"), ARRIVALS),
        start=1,
    ):
        for table in tables.values() if i == ARRIVALS else ():
            with suppress(SimulatedOutage):
                compact_tables(
                    [inject_failure(table, "drop_superseded")],
                    config.last_committed(spark),
                )
        stage_stream(source.stream(), *tables.values(), config).awaitTermination()

    join_keys = ["table_name", "job_run_id"]
    before = checkpoint_rows(
        _summarize_storage(tables).select(
            *join_keys, col("files").alias("files_before")
        )
    )
    compact_tables(tables.values(), config.last_committed(spark))
    metrics = (
        "row_count",
        "payloads",
        "live_partitions",
        "files_before",
        col("files").alias("files_after"),
    )
    return (
        _summarize_storage(tables).join(before, join_keys).select(*join_keys, *metrics)
    )


def _summarize_storage(tables: dict[str, SegmentedTable]) -> DataFrame:
    table_dfs = [
        table.read().select(
            "job_run_id",
            "hashed_json",
            layouts.MICRO_BATCH,
            "_metadata.file_path",
            lit(name),
        )
        for name, table in tables.items()
    ]
    combined = reduce(DataFrame.union, table_dfs).toDF(
        "job_run_id", "hashed_json", "piece", "file", "table_name"
    )
    return combined.groupBy("table_name", "job_run_id").agg(
        count("*").alias("row_count"),
        count_distinct("hashed_json").alias("payloads"),
        count_distinct("piece").alias("live_partitions"),
        count_distinct("file").alias("files"),
    )


def _set_up_stream(
    spark: SparkSession, snapshot_dir: str, table_name: str
) -> tuple[DataFrame, Sandbox, StreamConfig]:
    sandbox = Sandbox(spark)
    return (
        snapshot_source(spark, snapshot_dir, table_name).stream(),
        sandbox,
        StreamConfig(sandbox.progress_folder),
    )

"""Plans that stage, replay and backfill windows."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tidegate import schemas
from tidegate.functions.windows import WINDOW_LENGTH, Windows
from tidegate.jobs import stage
from tidegate.operators.groups import count_rows_per_table
from tidegate.operators.routing import findings, quarantine_rows, route, staging_rows
from tidegate.operators.window_requests import validate_requests, parse_window_starts
from tidegate.plans.period import LIVE_END, LIVE_START, NOW, RAW_START
from tidegate.session import run_concurrently
from tidegate.sources.raw import is_in_window_order, scan_range
from tidegate.sources.sandbox import Sandbox
from tidegate.sources.snapshot import read_snapshot, snapshot_source
from tidegate.sources.warehouse import Warehouse

RETRIGGERED_STARTS = (
    datetime(2026, 10, 31, 1, 10, tzinfo=UTC),
    datetime(2026, 10, 31, 1, 50, tzinfo=UTC),
    datetime(2026, 10, 31, 2, 30, tzinfo=UTC),
)

_COUNTS = ("rows_read", "rows_written_staging", "rows_quarantined")
_OUTCOME = ("window_start", "window_end", *_COUNTS, "unexpected_columns", "status")


def window_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw envelopes in the live window, unmodified."""
    return scan_range(read_snapshot(spark, folder, "raw_events"), LIVE_START, LIVE_END)


def derive_job_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the job run id for each requested window start, or report why it cannot be derived."""
    starts = parse_window_starts(read_snapshot(spark, folder, "window_requests"))
    return starts.select("request_id", "outcome", "start_utc", "job_run_id")


def rejected_window_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scheduler requests that the staging job rejects, with the rejection reason."""
    validated = validate_requests(read_snapshot(spark, folder, "window_requests"))
    return validated.filter(col("rejection").isNotNull()).select(
        "request_id", "window_start", "window_end", "rejection"
    )


def stage_window(spark: SparkSession, folder: str) -> DataFrame:
    """Run the staging job for the live window and return the statistics row that it stored."""
    raw = snapshot_source(spark, folder, "raw_events")
    run_stats = stage.run_window(raw, Sandbox(spark).warehouse(), LIVE_START, LIVE_END)
    return run_stats.select(
        "job_run_id", "source_table", *_OUTCOME, "error_message", "latency_seconds"
    )


def stage_window_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the whole raw period in one run and return a statistics row per window, including empty windows."""
    return _replay_raw_windows(spark, folder, Sandbox(spark).warehouse()).select(
        "job_run_id", *_OUTCOME
    )


def stage_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write all valid raw rows to an empty staging table and return it."""
    envelopes = read_snapshot(spark, folder, "raw_events")
    staging = Sandbox(spark).warehouse().staging.ensure()
    staging.overwrite(
        staging_rows(route(envelopes)), clustered=is_in_window_order(envelopes)
    )
    return staging.read()


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write invalid raw rows, deduplicated by window and payload, to an empty quarantine table and return it."""
    quarantine = Sandbox(spark).warehouse().quarantine.ensure()
    quarantine.overwrite(
        quarantine_rows(findings(route(read_snapshot(spark, folder, "raw_events"))))
    )
    return quarantine.read().select(
        *schemas.key_first_columns(
            schemas.QUARANTINED_EVENT, "job_run_id", "hashed_json"
        )
    )


def stage_requested_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the windows with valid scheduler requests, and return request and row counts per window."""
    raw = snapshot_source(spark, folder, "raw_events")
    requests = read_snapshot(spark, folder, "window_requests")
    result = stage.run_requests(raw, Sandbox(spark).warehouse(), requests)
    return result.staged.select("job_run_id", "requests", *_COUNTS)


def replay_over_stale_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the raw period, overwriting stale output from crashed attempts, and return row counts per window."""
    warehouse = Sandbox(spark).restore(folder, "staging", "quarantine")
    _replay_raw_windows(spark, folder, warehouse)
    staged_ids = warehouse.staging.read().select("job_run_id", "id")
    rows = staged_ids.unionByName(
        warehouse.quarantine.read().select("job_run_id"), allowMissingColumns=True
    )
    return rows.groupBy("job_run_id").agg(
        count("id").alias("staged_rows"),
        count_distinct("id").alias("distinct_ids"),
        count_if(col("id").isNull()).alias("quarantined_rows"),
    )


def stage_concurrent_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the live window and three retriggered windows concurrently on shared tables, and count rows per window."""
    warehouse = Sandbox(spark).restore(folder, "staging", "quarantine")
    _run_concurrent_windows(spark, folder, warehouse)
    return _count_stored_rows(warehouse)


def stage_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Stage only the windows without a successful last run, and report on every window that has raw rows."""
    raw = snapshot_source(spark, folder, "raw_events")
    warehouse = Sandbox(spark).restore(folder, "staging", "quarantine", "statistics")
    restaged = stage.catch_up(raw, warehouse).select(
        "job_run_id", lit(True).alias("restaged")
    )
    raw_windows = Windows.holding(raw.read()).id_rows(spark)
    report = raw_windows.join(restaged, "job_run_id", "left").join(
        _count_stored_rows(warehouse), "job_run_id", "left"
    )
    return report.fillna(False).fillna(0)


def replay_late_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Replay windows with late-arriving raw rows since their last successful run, and return their row counts."""
    warehouse = Sandbox(spark).restore(folder, "staging", "quarantine", "statistics")
    replayed = stage.replay_late(
        snapshot_source(spark, folder, "raw_events"), warehouse
    )
    return replayed.select("job_run_id", "rows_read").join(
        _count_stored_rows(warehouse), "job_run_id"
    )


def stage_atomic_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Atomically replace the live and retriggered windows in staging, and return the staging table."""
    warehouse = Sandbox(spark).restore(folder, "staging")
    _run_concurrent_windows(spark, folder, warehouse, atomic=True)
    return warehouse.staging.read()


def _run_concurrent_windows(
    spark: SparkSession, folder: str, warehouse: Warehouse, atomic: bool = False
) -> None:
    run = partial(
        stage.run_window,
        snapshot_source(spark, folder, "raw_events"),
        warehouse,
        atomic=atomic,
    )
    run_concurrently(
        spark,
        [
            partial(run, start, start + WINDOW_LENGTH)
            for start in (*RETRIGGERED_STARTS, LIVE_START)
        ],
    )


def _replay_raw_windows(
    spark: SparkSession, folder: str, warehouse: Warehouse
) -> DataFrame:
    raw = snapshot_source(spark, folder, "raw_events")
    return stage.run_windows(
        raw, warehouse, Windows.between(RAW_START, NOW) | Windows.holding(raw.read())
    )


def _count_stored_rows(warehouse: Warehouse) -> DataFrame:
    return count_rows_per_table(
        "job_run_id",
        staged_rows=warehouse.staging.read(),
        quarantined_rows=warehouse.quarantine.read(),
    )

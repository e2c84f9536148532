"""Operational monitoring: window status, job health and table reconciliation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tidegate.functions.windows import Windows, derive_job_run_id
from tidegate.jobs.merge import merge_statistics
from tidegate.jobs.quarantine import DEFAULT_RETENTION_DAYS
from tidegate.operators.run_state import (
    get_latest_attempts,
    is_success,
    find_windows_with_late_rows,
)
from tidegate.plans.period import HISTORY_START, NOW, RAW_START
from tidegate.reports import batches, reconciliation, runs
from tidegate.reports.partitions import summarize_partitions
from tidegate.sources import layouts
from tidegate.sources.sandbox import Sandbox
from tidegate.sources.snapshot import read_snapshot, read_snapshots


def latest_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest statistics row for each window."""
    return get_latest_attempts(read_snapshot(spark, folder, "run_stats"))


def run_stats_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert older attempts, then the last week's, into a table with one row per window, and summarize it by month."""
    attempts = read_snapshot(spark, folder, "run_stats")
    history_table = Sandbox(spark).table(
        "statistics_history", layouts.STATISTICS_HISTORY
    )
    is_recent = col("created_at") >= lit(NOW - timedelta(weeks=1))
    for increment_filter in (~is_recent, is_recent):
        merge_statistics(history_table, attempts.filter(increment_filter))
    by_month = history_table.read().groupBy("ym")
    return by_month.agg(
        count("*").alias("windows"),
        count_if(~is_success()).alias("failed_windows"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_quarantined").alias("rows_quarantined"),
    )


def run_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the staging job's attempts, failures and latency per day."""
    return runs.summarize_daily_health(read_snapshot(spark, folder, "run_stats"))


def unfinished_window_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous ranges of windows that still need a successful run."""
    return runs.find_unfinished_ranges(
        read_snapshot(spark, folder, "run_stats"), Windows.between(HISTORY_START, NOW)
    )


def late_row_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Find windows that received late-arriving raw rows after their last successful run."""
    return find_windows_with_late_rows(
        *read_snapshots(spark, folder, "raw_events", "run_stats")
    )


def quality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up data quality metrics for the raw rows by window, hour, day and month."""
    return reconciliation.roll_up_quality(read_snapshot(spark, folder, "raw_events"))


def stored_vs_recomputed(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stored staging and quarantine windows with results recomputed from the raw rows."""
    tables = read_snapshots(
        spark, folder, "raw_events", "stg_events", "quarantine_events"
    )
    return reconciliation.reconcile_with_raw(
        *tables, since=derive_job_run_id(RAW_START)
    )


def reconcile_stats_with_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the row counts reported in the run statistics with the stored row counts."""
    tables = read_snapshots(
        spark, folder, "run_stats", "stg_events", "prod_events", "quarantine_events"
    )
    return reconciliation.reconcile_with_statistics(*tables)


def batch_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each producer batch through the raw, staging, quarantine and prod tables."""
    tables = read_snapshots(
        spark, folder, "raw_events", "stg_events", "quarantine_events", "prod_events"
    )
    return batches.trace_batch_lineage(*tables)


def partition_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Count each table's live partitions, and those that publishing or retention should already have dropped."""
    dfs = read_snapshots(
        spark,
        folder,
        "raw_events",
        "stg_events",
        "quarantine_events",
        "run_stats",
        "prod_events",
    )
    tables = dict(zip(("raw", "staging", "quarantine", "statistics", "prod"), dfs))
    return summarize_partitions(tables, NOW, timedelta(days=DEFAULT_RETENTION_DAYS))

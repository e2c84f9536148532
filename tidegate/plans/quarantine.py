"""Plans that maintain and report on the quarantine table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidegate import schemas
from tidegate.jobs.merge import archive_quarantine
from tidegate.jobs.quarantine import expire_windows, recover, redrive, repair
from tidegate.operators.groups import count_rows_per_table
from tidegate.plans.period import NOW
from tidegate.reports.quarantine import (
    find_recurring_payloads,
    get_id_resolution_status,
    summarize_errors,
)
from tidegate.sources import layouts
from tidegate.sources.sandbox import Sandbox
from tidegate.sources.snapshot import read_snapshot, read_snapshots


def quarantine_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Drop windows quarantined for over 14 days, and return each window's row counts before and after."""
    quarantine = Sandbox(spark).restore(folder, "quarantine").quarantine
    report = expire_windows(quarantine, NOW)
    return report.join(
        count_rows_per_table("job_run_id", rows_after=quarantine.read()),
        "job_run_id",
        "left",
    ).fillna(0)


def quarantine_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Move quarantined payloads that now pass validation to staging, and return row counts per quarantined window."""
    warehouse = Sandbox(spark).restore(folder, "staging", "quarantine")
    report = redrive(warehouse)
    row_counts = count_rows_per_table(
        "job_run_id",
        quarantined_rows=warehouse.quarantine.read(),
        staged_rows=warehouse.staging.read(),
    )
    return report.join(row_counts, "job_run_id", "left").fillna(0)


def quarantine_repair_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Repair quarantined events where possible, write them to a table with the staging layout, and return it."""
    repaired_table = Sandbox(spark).table("repaired_events", layouts.REPAIRED_EVENTS)
    repair(read_snapshot(spark, folder, "quarantine_events"), repaired_table)
    return repaired_table.read().drop("processed_at")


def quarantine_to_prod(spark: SparkSession, folder: str) -> DataFrame:
    """Restage, audit and publish recoverable payloads, and return each affected window's status and row counts."""
    warehouse = Sandbox(spark).restore(
        folder, "staging", "quarantine", "statistics", "prod"
    )
    report = recover(warehouse)
    row_counts = count_rows_per_table(
        "job_run_id",
        staging_rows=warehouse.staging.read(),
        prod_rows=warehouse.prod.read(),
    )
    return report.join(row_counts, "job_run_id")


def quarantine_long_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Merge quarantine into a monthly archive in two increments (older rows, then the last week), and return it."""
    quarantined = read_snapshot(spark, folder, "quarantine_events")
    archive = Sandbox(spark).table("quarantine_archive", layouts.QUARANTINE_ARCHIVE)
    is_recent = col("quarantined_at") >= lit(NOW - timedelta(weeks=1))
    for predicate in (~is_recent, is_recent):
        archive_quarantine(archive, quarantined.filter(predicate))
    return archive.read().select(
        *schemas.key_first_columns(
            schemas.QUARANTINED_EVENT, "job_run_id", "hashed_json"
        ),
        "ym",
    )


def quarantine_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize stored validation errors by day, type and field."""
    return summarize_errors(read_snapshot(spark, folder, "quarantine_events"))


def quarantine_repeat_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid payloads that recur in multiple windows."""
    return find_recurring_payloads(read_snapshot(spark, folder, "quarantine_events"))


def quarantine_resolved_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Report which quarantined ids were resolved by a later valid record and which are still missing."""
    return get_id_resolution_status(
        *read_snapshots(spark, folder, "quarantine_events", "stg_events", "prod_events")
    )

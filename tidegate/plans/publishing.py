"""Plans that publish staged windows and report on published data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tidegate import schemas
from tidegate.functions.literals import is_in
from tidegate.functions.windows import Windows
from tidegate.jobs import merge, publish, stage
from tidegate.operators.groups import count_rows_per_table
from tidegate.plans.period import NOW
from tidegate.reports import published, staged
from tidegate.sources import layouts
from tidegate.sources.sandbox import Sandbox
from tidegate.sources.snapshot import read_snapshot, read_snapshots, snapshot_source


def raw_to_prod(spark: SparkSession, folder: str) -> DataFrame:
    """Write, audit and publish every raw window into empty tables, and return each window's row counts by table."""
    raw = snapshot_source(spark, folder, "raw_events")
    warehouse = Sandbox(spark).warehouse()
    run_stats = stage.run_windows(raw, warehouse, Windows.holding(raw.read()))
    promoted_ids = publish.publish_ready_windows(warehouse)
    row_counts = count_rows_per_table(
        "job_run_id",
        prod_rows=warehouse.prod.read(),
        staging_rows=warehouse.staging.read(),
        quarantine_rows=warehouse.quarantine.ensure().read(),
    )
    windows = run_stats.select(
        "job_run_id", "rows_read", is_in("job_run_id", promoted_ids).alias("published")
    )
    return windows.join(row_counts, "job_run_id")


def publish_audited_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Promote the staged windows that ran successfully and pass the audit, and return the updated prod table."""
    warehouse = Sandbox(spark).restore(folder, "staging", "prod", "statistics")
    publish.publish_ready_windows(warehouse)
    return warehouse.prod.read()


def publish_after_retry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop retry duplicates before promoting ready windows, and return each staged window's status and row counts."""
    warehouse = Sandbox(spark).restore(folder, "staging", "prod", "statistics")
    ready_windows = publish.get_ready_windows(warehouse)
    publish.drop_retry_duplicates(warehouse.staging, ready_windows)
    promoted_ids = publish.promote(warehouse, ready_windows)
    row_counts = count_rows_per_table(
        "job_run_id",
        rows_before=read_snapshot(spark, folder, "stg_events"),
        staging_rows=warehouse.staging.read(),
        prod_rows=warehouse.prod.read(),
    )
    output_columns = (
        "rows_before",
        is_in("job_run_id", promoted_ids).alias("published"),
        "staging_rows",
        "prod_rows",
    )
    return row_counts.filter(col("rows_before") > 0).select(
        "job_run_id", *output_columns
    )


def publish_typed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write all staged rows to a table with parsed event timestamps, and return it."""
    typed_table = Sandbox(spark).table("typed_events", layouts.TYPED_EVENTS)
    publish.publish_typed(read_snapshot(spark, folder, "stg_events"), typed_table)
    return typed_table.read()


def publish_upsert_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert staging into a copy of prod deduplicated by id, and return the table with each id's merge action."""
    target_table = Sandbox(spark).table("events_by_id", layouts.EVENTS_BY_ID)
    merge.merge_events(target_table, read_snapshot(spark, folder, "prod_events"))
    actions = merge.upsert_events(
        target_table, read_snapshot(spark, folder, "stg_events")
    )
    action = coalesce("action", lit("kept")).alias("action")
    return (
        target_table.read()
        .join(actions, "id", "left")
        .select(*schemas.EVENT.names, action)
    )


def publish_unseen_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Append distinct staged payloads that are not yet in prod, and count staged rows by window and outcome."""
    prod = Sandbox(spark).restore(folder, "prod").prod
    report = publish.append_new_payloads(
        read_snapshot(spark, folder, "stg_events"), prod
    )
    return report.join(
        count_rows_per_table("job_run_id", prod_rows=prod.read()), "job_run_id", "left"
    ).fillna(0)


def publish_preview_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Count the prod rows that publishing each staged window would add, remove or leave unchanged."""
    return staged.preview_changes(
        *read_snapshots(spark, folder, "stg_events", "prod_events")
    )


def staging_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """List the windows still in staging, with their age and what blocks them from being published."""
    return staged.summarize_backlog(
        *read_snapshots(spark, folder, "stg_events", "prod_events", "run_stats"),
        now=NOW,
    )


def published_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count published events by event type and event-time hour."""
    return published.count_hourly_events(read_snapshot(spark, folder, "prod_events"))

"""Fault injection drills: fail a job at a critical step or inject known defects, then report the table state."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from copy import copy
from dataclasses import replace
from datetime import UTC, datetime
from typing import NoReturn, TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, row_number

from tidegate.functions.windows import Windows
from tidegate.jobs.load import Loader
from tidegate.jobs.publish import publish_ready_windows
from tidegate.jobs.stage import DEFAULT_WINDOWS_PER_PASS, run_windows
from tidegate.operators.groups import count_rows_per_table
from tidegate.operators.payloads import identified
from tidegate.plans.period import HIGH_WATER_MARK, SEED
from tidegate.reports.batches import check_defect_routing
from tidegate.session import checkpoint_rows
from tidegate.sources.sandbox import Sandbox
from tidegate.sources.snapshot import read_snapshots, snapshot_source

T = TypeVar("T")

SECOND_LOAD_START = datetime(2026, 11, 2, 3, tzinfo=UTC)


class SimulatedOutage(RuntimeError):
    """Raised by a drill to interrupt a job."""


def inject_failure(target: T, method_name: str) -> T:
    """Return a shallow copy of a table or state handle whose ``method_name`` only raises :class:`SimulatedOutage`."""

    def raise_outage(*_args: object, **_kwargs: object) -> NoReturn:
        raise SimulatedOutage(f"{method_name} is out of service for a drill")

    patched = copy(target)
    setattr(patched, method_name, raise_outage)
    return patched


def interleave_job(
    target: T, method_name: str, concurrent_job: Callable[[], object]
) -> T:
    """Return a copy of a table handle that runs ``concurrent_job`` to completion before each ``method_name`` call."""

    def wrapper(*args: object, **kwargs: object) -> object:
        concurrent_job()
        return getattr(target, method_name)(*args, **kwargs)

    patched = copy(target)
    setattr(patched, method_name, wrapper)
    return patched


def stage_crash_and_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all windows during a quarantine outage, then retry. Return each attempt's statistics and stored counts."""
    raw = snapshot_source(spark, folder, "raw_events")
    warehouse = Sandbox(spark).warehouse()
    windows = Windows.holding(raw.read())

    def count_stored_rows(attempt: int) -> DataFrame:
        staged_df = warehouse.staging.ensure().read()
        quarantined_df = warehouse.quarantine.ensure().read()
        counts = count_rows_per_table(
            "job_run_id", stored_staging=staged_df, stored_quarantine=quarantined_df
        )
        return counts.withColumn("attempt", lit(attempt))

    failing_warehouse = replace(
        warehouse, quarantine=inject_failure(warehouse.quarantine, "overwrite")
    )
    for chunk in windows.split(DEFAULT_WINDOWS_PER_PASS):
        with suppress(SimulatedOutage):
            run_windows(raw, failing_warehouse, chunk)
    counts_after_crash = checkpoint_rows(count_stored_rows(1))
    run_windows(raw, warehouse, windows)

    attempt = (
        row_number()
        .over(Window.partitionBy("job_run_id").orderBy("created_at"))
        .alias("attempt")
    )
    stats_cols = ("status", "error_message", "rows_written_staging", "rows_quarantined")
    attempts = (
        warehouse.statistics.ensure().read().select("job_run_id", attempt, *stats_cols)
    )
    return attempts.join(
        counts_after_crash.union(count_stored_rows(2)),
        ["job_run_id", "attempt"],
        "left",
    ).fillna(0)


def publish_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Fail a publish between the prod write and the staging cleanup, then rerun it twice.

    Return the row counts per window after the failure and after the reruns.
    """
    warehouse = Sandbox(spark).restore(folder, "staging", "prod", "statistics")
    staging, prod = warehouse.staging, warehouse.prod

    with suppress(SimulatedOutage):
        publish_ready_windows(
            replace(warehouse, staging=inject_failure(staging, "drop_versions"))
        )
    counts_after_crash = checkpoint_rows(
        count_rows_per_table(
            "job_run_id",
            staging_rows_at_stop=staging.read(),
            prod_rows_at_stop=prod.read(),
        )
    )
    publish_ready_windows(warehouse)
    publish_ready_windows(warehouse)

    final_counts = count_rows_per_table(
        "job_run_id", staging_rows=staging.read(), prod_rows=prod.read()
    )
    return counts_after_crash.join(final_counts, "job_run_id", "left").fillna(0)


def publish_beside_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all raw windows between a publish's prod write and staging cleanup, then publish again.

    Return the final staging and prod row counts per window.
    """
    raw = snapshot_source(spark, folder, "raw_events")
    warehouse = Sandbox(spark).restore(folder, "staging", "prod", "statistics")

    def replay() -> None:
        run_windows(raw, warehouse, Windows.holding(raw.read()))

    publish_ready_windows(
        replace(
            warehouse,
            staging=interleave_job(warehouse.staging, "drop_versions", replay),
        )
    )
    publish_ready_windows(warehouse)
    return count_rows_per_table(
        "job_run_id",
        staging_rows=warehouse.staging.read(),
        prod_rows=warehouse.prod.read(),
    )


def load_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Load in two runs, fail the second before it saves the id state, retry it, and summarize each batch's ids."""
    requests, records = read_snapshots(
        spark, folder, "load_requests", "pending_records"
    )
    in_first_load = col("run_ts") < lit(SECOND_LOAD_START)
    loader = Loader(spark, Sandbox(spark).name("raw_events"))
    loader.state.save(HIGH_WATER_MARK)

    loader.load(requests.filter(in_first_load), records)
    failing_loader = copy(loader)
    failing_loader.state = inject_failure(loader.state, "save")
    with suppress(SimulatedOutage):
        failing_loader.load(requests.filter(~in_first_load), records)
    loader.load(requests.filter(~in_first_load), records)

    by_batch = identified(loader.table.read()).groupBy("batch_id")
    return by_batch.agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        count_distinct("id").alias("distinct_ids"),
        count("*").alias("row_count"),
        lit(loader.state.read()).cast("bigint").alias("final_state"),
    )


def defect_routing_drill(spark: SparkSession, folder: str) -> DataFrame:
    """Load each request with injected defects, stage the result, and check that each batch is routed correctly."""
    sandbox = Sandbox(spark)
    loader = Loader(spark, sandbox.name("raw_events"))
    warehouse = sandbox.warehouse()
    loader.load_with_defects(
        *read_snapshots(spark, folder, "load_requests", "pending_records"), SEED
    )
    run_windows(loader.table, warehouse, Windows.holding(loader.table.read()))
    staged_df = warehouse.staging.ensure().read()
    quarantined_df = warehouse.quarantine.ensure().read()
    return check_defect_routing(loader.table.read(), staged_df, quarantined_df)

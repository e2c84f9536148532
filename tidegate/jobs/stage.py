"""Staging job: read raw envelopes by window, validate them, and overwrite those windows in staging and quarantine.

A single window and a year-long backfill use the same code path, with a fixed number of Spark jobs per batch. Failures
are not rolled back: the next run overwrites any partial output.

Each batch reads and validates every payload once and writes all rows as a new version, partitioned by validation result
and window. Staging partitions point to the valid rows, and quarantine rows and counts are derived from the same files,
so all three stay consistent. Nothing is cached, and valid rows are not shuffled if the raw files are ordered by time.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tidegate.functions.windows import WINDOWS_PER_DAY, Windows
from tidegate.jobs.attempt import Attempt
from tidegate.operators.routing import (
    REJECTED,
    quarantine_rows,
    route,
    to_routed_schema,
    extract_routed_findings,
    window_counts,
    count_findings_by_window,
)
from tidegate.operators.run_state import get_window_states, find_windows_with_late_rows
from tidegate.operators.window_requests import validate_requests
from tidegate.session import checkpoint_rows
from tidegate.sources.raw import is_in_window_order, scan_since, scan_windows
from tidegate.sources.tables import AppendOnlyTable, Source, partition_values
from tidegate.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DEFAULT_WINDOWS_PER_PASS = 7 * WINDOWS_PER_DAY


def run_window(
    raw: Source,
    warehouse: Warehouse,
    start: datetime,
    end: datetime,
    atomic: bool = False,
) -> DataFrame:
    """Stage the single window ``[start, end)`` and return its statistics row. Both bounds must be timezone-aware.

    Set ``atomic`` to swap the window into staging atomically when the table has concurrent readers.
    """
    return _run_pass(raw, warehouse, Windows.single(start, end), atomic)


def run_range(
    raw: Source, warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Stage or replay every window in ``[start, end)``, including empty ones, and return their statistics rows."""
    return run_windows(raw, warehouse, Windows.between(start, end))


def run_windows(
    raw: Source,
    warehouse: Warehouse,
    windows: Windows,
    windows_per_pass: int = DEFAULT_WINDOWS_PER_PASS,
) -> DataFrame:
    """Stage the given windows and return one statistics row per window.

    Each window is fully rebuilt from its raw rows; other windows are left untouched. Long replays run in batches of
    ``windows_per_pass``, each recorded on completion, to limit the work lost to a failure.

    Raises:
        Exception: The error that failed a batch, re-raised after recording a failure row for each of its windows.
    """
    stats_dfs = [
        _run_pass(raw, warehouse, batch) for batch in windows.split(windows_per_pass)
    ]
    return (
        reduce(DataFrame.union, stats_dfs) if stats_dfs else warehouse.attempts_on([])
    )


def _run_pass(
    raw: Source, warehouse: Warehouse, windows: Windows, atomic: bool = False
) -> DataFrame:
    attempt = Attempt(warehouse.statistics.spark, raw.name, windows)
    try:
        with attempt.step("ensure_tables"):
            # Create the statistics table first so that failures on the other two can be recorded.
            warehouse.statistics.ensure().add_partitions(windows.months)
            warehouse.staging.ensure()
            warehouse.quarantine.ensure()
        with attempt.step("read"):
            envelopes_df = scan_windows(raw.read(), windows)
            is_ordered = is_in_window_order(envelopes_df)
        with warehouse.staging.store.draft() as draft:
            with attempt.step("validation"):
                draft.write(to_routed_schema(route(envelopes_df)), clustered=is_ordered)
                routed_df = draft.read()
                counts_df = _count_rows_per_window(
                    extract_routed_findings(routed_df), windows
                )
                counts = counts_df.select(
                    "job_run_id", "rows_read", "rows_quarantined"
                ).collect()
            with attempt.step("staging_write"):
                warehouse.staging.point_at(
                    draft.commit(draft.windows - {REJECTED}), atomic
                )
                warehouse.staging.drop_partitions(windows.ids - draft.windows)
            with attempt.step("quarantine_write"):
                rejected_df = quarantine_rows(
                    extract_routed_findings(
                        routed_df.filter(col("job_run_id") == REJECTED)
                    )
                )
                empty_partitions = [
                    row.job_run_id for row in counts if not row.rows_quarantined
                ]
                warehouse.quarantine.overwrite(
                    rejected_df, empty_partitions, clustered=len(windows) == 1
                )
        with attempt.step("stats_write"):
            stats_df = attempt.success_rows(
                counts_df, sum(row.rows_read for row in counts)
            )
            warehouse.statistics.append(stats_df, clustered=True)
    except Exception:
        _record_failure(attempt, warehouse.statistics)
        raise
    logger.info(
        "staged %d windows from %s to %s",
        len(windows),
        min(windows.ids),
        max(windows.ids),
    )
    return attempt.own_rows(warehouse.attempts_on(windows.ids))


def _count_rows_per_window(found: DataFrame, windows: Windows) -> DataFrame:
    """Return the row counts for each window, with zeros for empty windows."""
    zero_df = windows.id_rows(found.sparkSession).withColumn("row_count", lit(0))
    return checkpoint_rows(
        window_counts(
            count_findings_by_window(found).unionByName(
                zero_df, allowMissingColumns=True
            )
        )
    )


def _record_failure(attempt: Attempt, statistics: AppendOnlyTable) -> None:
    """Append failure rows on a best-effort basis. Errors are only logged to avoid masking the original exception."""
    try:
        statistics.append(attempt.failure_rows(), clustered=True)
    except Exception:
        logger.exception("could not record %s in %s", attempt.failure, statistics.name)


def find_pending_windows(
    raw: Source, warehouse: Warehouse, since: datetime | None = None
) -> Windows:
    """Return the windows from ``since`` onward that have raw rows and either never ran or failed their latest run."""
    raw_windows = Windows.holding(scan_since(raw.read(), since))
    states_df = get_window_states(warehouse.attempts_on(raw_windows.ids))
    return raw_windows - Windows.named(partition_values(states_df.filter("done")))


def find_late_windows(
    raw: Source, warehouse: Warehouse, since: datetime | None = None
) -> Windows:
    """Return the windows from ``since`` onward that received raw rows after their last successful run."""
    envelopes_df = scan_since(raw.read(), since)
    late_df = find_windows_with_late_rows(
        envelopes_df, warehouse.attempts_on(Windows.holding(envelopes_df).ids)
    )
    return Windows.named(partition_values(late_df))


def catch_up(
    raw: Source, warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Stage only the windows from :func:`find_pending_windows` and return their statistics rows."""
    return run_windows(raw, warehouse, find_pending_windows(raw, warehouse, since))


def replay_late(
    raw: Source, warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Fully reprocess the windows from :func:`find_late_windows` and return their statistics rows."""
    return run_windows(raw, warehouse, find_late_windows(raw, warehouse, since))


class RequestOutcome(NamedTuple):
    """Result of :func:`run_requests`.

    Attributes:
        staged: Statistics rows, with the request count for each window in ``requests``.
        rejected: Invalid requests, with the reason in ``rejection``.
    """

    staged: DataFrame
    rejected: DataFrame


def run_requests(
    raw: Source, warehouse: Warehouse, requests: DataFrame
) -> RequestOutcome:
    """Validate scheduler requests and stage each requested window once, deduplicating across time zones."""
    validated_df = validate_requests(requests)
    accepted_df = validated_df.filter(col("rejection").isNull())
    rejected_df = validated_df.filter(col("rejection").isNotNull()).select(
        *requests.columns, "rejection"
    )
    if rejection_counts := dict(rejected_df.groupBy("rejection").count().collect()):
        logger.warning("rejected window requests: %s", rejection_counts)
    stats_df = run_windows(raw, warehouse, Windows.holding(accepted_df, "start_utc"))
    request_counts_df = accepted_df.groupBy("job_run_id").agg(
        count("*").alias("requests")
    )
    return RequestOutcome(stats_df.join(request_counts_df, "job_run_id"), rejected_df)

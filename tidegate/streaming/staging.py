"""Streaming jobs for staging, quarantining and publishing."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tidegate import schemas
from tidegate.functions.literals import is_in
from tidegate.functions.windows import Windows
from tidegate.jobs.attempt import Attempt
from tidegate.jobs.publish import promote
from tidegate.operators.audit import DEFAULT_LIMITS, AuditLimits
from tidegate.operators.groups import without
from tidegate.operators.routing import (
    QUARANTINE_KEY,
    REJECTED,
    findings,
    quarantine_rows,
    route,
    to_routed_schema,
    extract_routed_findings,
)
from tidegate.operators.run_state import is_success
from tidegate.session import cached, checkpoint_rows, run_concurrently
from tidegate.sources.layouts import is_clustered
from tidegate.sources.pieces import SegmentedTable
from tidegate.sources.raw import RAW_TABLE
from tidegate.sources.tables import partition_values
from tidegate.sources.versions import parse_version_origin
from tidegate.sources.warehouse import Warehouse
from tidegate.streaming.micro_batches import (
    StreamConfig,
    write_micro_batch,
    read_prior_micro_batches,
)
from tidegate.streaming.monitors import PARTIAL_COUNTS, update_running_counts


def stage_stream(
    envelopes: DataFrame,
    staging: SegmentedTable,
    quarantine: SegmentedTable,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Append valid rows to staging and invalid rows to quarantine, by window. Both tables need a streamed layout."""
    staging.ensure()
    quarantine.ensure()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with cached(to_routed_schema(route(batch_df))) as routed_df:
            valid_df = routed_df.filter(col("job_run_id") != REJECTED)
            writes = [
                partial(
                    write_micro_batch,
                    staging,
                    valid_df,
                    batch_number,
                    is_clustered(valid_df, "job_run_id"),
                ),
                partial(
                    _quarantine_new_payloads,
                    extract_routed_findings(routed_df),
                    quarantine,
                    batch_number,
                ),
            ]
            run_concurrently(batch_df.sparkSession, writes)

    return schedule.start(envelopes, process_batch)


def for_streaming(warehouse: Warehouse) -> Warehouse:
    """Return a copy of the warehouse with quarantine and statistics as segmented tables under the same names."""
    quarantine, statistics = (
        SegmentedTable(table.spark, table.name, table.layout.streamed())
        for table in (warehouse.quarantine, warehouse.statistics)
    )
    return replace(warehouse, quarantine=quarantine, statistics=statistics)


def raw_to_prod_stream(
    envelopes: DataFrame,
    warehouse: Warehouse,
    schedule: StreamConfig,
    limits: AuditLimits = DEFAULT_LIMITS,
    source_table: str = RAW_TABLE,
) -> StreamingQuery:
    """Stage each micro-batch's windows, record their statistics, then audit and publish them.

    ``warehouse`` must come from :func:`for_streaming`. Rows for an already staged or published window create a new
    version that includes its existing rows and is audited in full. Prod keeps the last version that passed the audit.
    With a trigger interval close to the window length, each row is written once or twice. Partial counts are stored
    in a table named after the statistics table with a ``_tallies`` suffix.
    """
    spark = warehouse.staging.spark
    counts_table = SegmentedTable(
        spark, f"{warehouse.statistics.name}_tallies", PARTIAL_COUNTS
    )
    for table in (
        warehouse.statistics,
        warehouse.staging,
        warehouse.quarantine,
        warehouse.prod,
    ):
        table.ensure()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        attempt = Attempt(spark, source_table, Windows.holding(batch_df))
        with cached(to_routed_schema(route(batch_df))) as df:
            windows = _restage_windows(
                df.filter(col("job_run_id") != REJECTED),
                warehouse,
                f"batch{batch_number}",
            )
            _quarantine_new_payloads(
                extract_routed_findings(df), warehouse.quarantine, batch_number
            )
            counts_df = checkpoint_rows(
                update_running_counts(
                    extract_routed_findings(df), counts_table, batch_number
                )
            )
        if rows_read := counts_df.agg(F.sum("rows_read")).first()[0]:
            write_micro_batch(
                warehouse.statistics,
                attempt.success_rows(counts_df, rows_read),
                batch_number,
            )
        promote(warehouse, windows, limits)

    return schedule.start(envelopes, process_batch)


def _restage_windows(
    valid_df: DataFrame, warehouse: Warehouse, origin: str
) -> set[str]:
    """Stage a new version of each window in ``valid_df``, combining its existing and new rows.

    Windows whose latest version has this ``origin`` already contain the new rows and are not rewritten.
    """
    windows = partition_values(valid_df)
    latest_versions = warehouse.latest_versions(windows)
    already_written = {
        window
        for window, version in latest_versions.items()
        if parse_version_origin(version) == origin
    }
    df = warehouse.staging.store.read_versions(latest_versions).union(
        valid_df.select(*schemas.STAGED_EVENT.names)
    )
    warehouse.staging.overwrite(
        df.filter(is_in("job_run_id", windows - already_written)), origin=origin
    )
    return windows


def quarantine_stream(
    envelopes: DataFrame, quarantine: SegmentedTable, schedule: StreamConfig
) -> StreamingQuery:
    """Quarantine one row per window and invalid payload, deduplicating across all micro-batches."""
    quarantine.ensure()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        with cached(batch_df) as findings_df:
            _quarantine_new_payloads(findings_df, quarantine, batch_number)

    return schedule.start(
        findings(route(envelopes).filter(~col("valid"))), process_batch
    )


def _quarantine_new_payloads(
    found: DataFrame, quarantine: SegmentedTable, number: int
) -> None:
    if windows := partition_values(found.filter(col("rejected").isNotNull())):
        existing_df = read_prior_micro_batches(quarantine, windows, number)
        write_micro_batch(
            quarantine,
            without(quarantine_rows(found), existing_df, QUARANTINE_KEY),
            number,
        )


def publish_stream(
    statistics_df: DataFrame,
    warehouse: Warehouse,
    schedule: StreamConfig,
    limits: AuditLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Audit and publish each window when its success row arrives.

    A repeated trigger is a no-op because the window is no longer in staging. A replay that runs concurrently with a
    promotion stays staged and is published when its own success row arrives.
    """

    def process_batch(successes_df: DataFrame, _batch_number: int) -> None:
        promote(warehouse, partition_values(successes_df), limits)

    warehouse.staging.ensure()
    return schedule.start(
        statistics_df.filter(is_success()).select("job_run_id"), process_batch
    )

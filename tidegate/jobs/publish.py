"""Publishing jobs: audit staged windows and promote or merge them into consumer-facing tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count_if, first, lit

from tidegate import schemas
from tidegate.functions.aggregates import sum_where
from tidegate.functions.instants import parse_iso_timestamp, utc_date
from tidegate.functions.literals import is_in
from tidegate.operators.audit import DEFAULT_LIMITS, AuditLimits, audit_windows
from tidegate.operators.bloom import apply_bloom_filter
from tidegate.operators.groups import first_per_key, without
from tidegate.operators.run_state import get_window_states
from tidegate.session import checkpoint_rows
from tidegate.sources.layouts import is_clustered
from tidegate.sources.tables import (
    ReplaceableTable,
    UnsuitableTableError,
    partition_values,
)
from tidegate.sources.versions import VersionedTable
from tidegate.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def get_ready_windows(warehouse: Warehouse) -> set[str]:
    """Return the ids of staged windows whose latest run succeeded."""
    states_df = get_window_states(
        warehouse.attempts_on(warehouse.staging.ensure().partitions())
    )
    return partition_values(states_df.filter("done"))


def publish_ready_windows(
    warehouse: Warehouse, limits: AuditLimits = DEFAULT_LIMITS
) -> set[str]:
    """Run :func:`promote` on the windows from :func:`get_ready_windows` and return the published ids."""
    return promote(warehouse, get_ready_windows(warehouse), limits)


def promote(
    warehouse: Warehouse, windows: Iterable[str], limits: AuditLimits = DEFAULT_LIMITS
) -> set[str]:
    """Audit the given staged windows, replace those that pass in prod, drop them from staging and return their ids.

    No rows are copied: each prod window is atomically repointed to the audited files. Only the audited version is
    removed from staging, and only after prod references it. A concurrent replay therefore stays staged for the next
    promotion, and an interrupted run is recovered by publishing again. A window without staged rows never clears prod.
    """
    staging, prod, windows = (
        warehouse.staging.verify(),
        warehouse.prod.ensure(),
        set(windows),
    )
    if not isinstance(staging, VersionedTable):
        raise UnsuitableTableError(
            f"{staging.name} holds pieces of windows, not versions; merge it instead"
        )
    published = prod.versions(windows)
    staged = staging.versions(windows)
    audit_df = audit_windows(staging.store.read_versions(staged), limits=limits)
    failed_checks = dict(audit_df.select("job_run_id", "failed_checks").collect())
    if rejected := {
        window: checks for window, checks in sorted(failed_checks.items()) if checks
    }:
        logger.info("held back by the audit: %s", rejected)
    # A concurrent promotion may have published a newer version during the audit.
    superseded = {
        window
        for window, version in prod.versions(windows).items()
        if version != published.get(window)
    }
    to_publish = {
        window: staged[window]
        for window in set(failed_checks) - set(rejected) - superseded
    }
    prod.point_at(to_publish, atomic=True)
    staging.drop_versions(to_publish)
    return set(to_publish)


def drop_retry_duplicates(
    staging: ReplaceableTable, windows: Iterable[str]
) -> set[str]:
    """Deduplicate the given staged windows and return the ids of those rewritten.

    Staging retains duplicates from producer retries, and too many of them cause an otherwise valid window to fail its
    audit. Windows without duplicates are identified from their hashes alone and are not rewritten.
    """
    staged_df = staging.read(windows)
    envelope_counts_df = staged_df.groupBy(
        "job_run_id", "batch_id", "hashed_json"
    ).count()
    if affected_windows := partition_values(
        envelope_counts_df.filter(col("count") > 1)
    ):
        grouped = staged_df.filter(is_in("job_run_id", affected_windows)).groupBy(
            "job_run_id", *schemas.EVENT.names
        )
        staging.overwrite(grouped.agg(F.min("processed_at").alias("processed_at")))
    return affected_windows


def publish_typed(staged: DataFrame, typed_table: ReplaceableTable) -> None:
    """Overwrite the staged windows in ``typed_table``, adding ``event_ts`` as a timestamp (null if unparseable)."""
    parsed_df = staged.withColumn("event_time", parse_iso_timestamp(col("event_ts")))
    typed_df = parsed_df.withColumn("event_date", utc_date("event_time"))
    typed_table.ensure().overwrite(
        typed_df, clustered=is_clustered(staged, "job_run_id")
    )


def append_new_payloads(staged: DataFrame, prod: ReplaceableTable) -> DataFrame:
    """Insert each payload missing from prod once, from the earliest window containing it. Existing rows are unchanged.

    Returns:
        One row per staged window, with ``staged_rows`` broken down into ``already_published``, ``inserted`` and
        ``repeats_skipped``.
    """
    # Checkpoint so that the result reflects prod before the append.
    payloads_df = checkpoint_rows(_find_first_windows(staged, prod.ensure().read()))
    is_published = col("first_window").isNull()
    earliest_df = first_per_key(
        staged,
        ["hashed_json"],
        ["job_run_id", "source_loaded_at", "batch_id", "processed_at"],
    )
    prod.append(without(earliest_df, payloads_df.filter(is_published), ["hashed_json"]))

    staged_count = F.sum("count")
    published_count = sum_where(is_published, "count")
    inserted_count = count_if(col("first_window") == col("job_run_id"))
    return payloads_df.groupBy("job_run_id").agg(
        staged_count.alias("staged_rows"),
        published_count.alias("already_published"),
        inserted_count.alias("inserted"),
        (staged_count - published_count - inserted_count).alias("repeats_skipped"),
    )


def _find_first_windows(staged: DataFrame, published: DataFrame) -> DataFrame:
    """Return each payload's ``count`` per staged window and its ``first_window`` (null if already published)."""
    candidate_matches_df = apply_bloom_filter(
        published.select("hashed_json", lit(None)), staged, "hashed_json"
    )
    occurrences_df = staged.select("hashed_json", "job_run_id").union(
        candidate_matches_df
    )
    window_spec = Window.partitionBy("hashed_json").orderBy(
        asc_nulls_first("job_run_id")
    )
    return (
        occurrences_df.groupBy("hashed_json", "job_run_id")
        .count()
        .withColumn("first_window", first("job_run_id").over(window_spec))
        .filter(col("job_run_id").isNotNull())
    )

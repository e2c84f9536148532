"""Quarantine table maintenance: expire old windows and reprocess quarantined rows."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, desc, lit

from tidegate import schemas
from tidegate.functions.instants import require_timezone
from tidegate.functions.literals import is_in
from tidegate.jobs.publish import promote, get_ready_windows
from tidegate.operators.audit import DEFAULT_LIMITS, AuditLimits
from tidegate.operators.groups import count_rows_per_table, first_per_key
from tidegate.operators.repair import repair_events, recover_events
from tidegate.operators.routing import QUARANTINE_KEY, error_columns, staging_rows
from tidegate.operators.validation import validate
from tidegate.session import checkpoint_rows
from tidegate.sources.tables import ReplaceableTable, partition_values
from tidegate.sources.warehouse import Warehouse

DEFAULT_RETENTION_DAYS = 14


def expire_windows(
    quarantine: ReplaceableTable,
    now: datetime,
    retention_days: int = DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Drop windows whose latest row was quarantined more than ``retention_days`` ago. No files are rewritten.

    Returns:
        One row per window, with ``newest_quarantined_at``, ``rows_before`` and a ``dropped`` flag.
    """
    if retention_days < 0:
        raise ValueError(
            f"the retention must not be negative, got {retention_days} days"
        )
    cutoff = require_timezone(now) - timedelta(days=retention_days)
    summary_df = checkpoint_rows(
        quarantine.read()
        .groupBy("job_run_id")
        .agg(
            F.max("quarantined_at").alias("newest_quarantined_at"),
            count("*").alias("rows_before"),
        )
        .withColumn("dropped", col("newest_quarantined_at") < lit(cutoff))
    )
    quarantine.drop_partitions(partition_values(summary_df.filter("dropped")))
    return summary_df


def redrive(warehouse: Warehouse, windows: Iterable[str] | None = None) -> DataFrame:
    """Revalidate quarantined envelopes in the given windows (all by default) and stage those that now pass.

    A payload that still fails keeps one row, with updated errors and its existing ``quarantined_at``, so a redrive does
    not extend retention. A lightweight first pass finds the windows that change; payloads in other windows are
    neither shuffled nor rewritten. Staging is written first and skips payloads it already contains, so a failure
    between the two writes neither loses nor duplicates rows.

    Returns:
        One row per quarantined window, with the number of payloads ``released`` and how many of those were
        ``added_to_staging``.
    """
    quarantined_df = warehouse.quarantine.read(windows)
    errors_unchanged = col("validation_errors").eqNullSafe(
        error_columns()["validation_errors"]
    )
    payloads_df = (
        validate(quarantined_df)
        .groupBy(*QUARANTINE_KEY)
        .agg(
            bool_or("valid").alias("valid"),
            (bool_and(errors_unchanged) & (count("*") == 1)).alias("as_stored"),
        )
    )
    summary_df = checkpoint_rows(
        payloads_df.groupBy("job_run_id").agg(
            count_if("valid").alias("released"),
            count_if(~col("valid")).alias("retained"),
            bool_or(col("valid") | ~col("as_stored")).alias("changes"),
        )
    )
    changed = summary_df.filter("changes").collect()
    if not changed:
        return summary_df.select(
            "job_run_id", "released", lit(0).cast("bigint").alias("added_to_staging")
        )

    windows_to_release = {row.job_run_id for row in changed if row.released}
    valid_df = validate(
        quarantined_df.filter(is_in("job_run_id", windows_to_release))
    ).filter("valid")
    added_df = _release_to_staging(
        staging_rows(_get_latest_records(valid_df.drop("data"))),
        windows_to_release,
        warehouse,
    )
    invalid_df = validate(
        quarantined_df.filter(is_in("job_run_id", (row.job_run_id for row in changed)))
    ).filter("NOT valid")
    retained_df = _get_latest_records(
        invalid_df.withColumns(error_columns()).select(*schemas.QUARANTINED_EVENT.names)
    )
    warehouse.quarantine.overwrite(
        retained_df, emptied={row.job_run_id for row in changed if not row.retained}
    )

    added_counts_df = count_rows_per_table("job_run_id", added_to_staging=added_df)
    return (
        summary_df.select("job_run_id", "released")
        .join(added_counts_df, "job_run_id", "left")
        .fillna(0)
    )


def recover(
    warehouse: Warehouse,
    windows: Iterable[str] | None = None,
    limits: AuditLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Stage, audit and publish quarantined payloads that are now valid or can be repaired.

    Recovered payloads are removed from quarantine once staged; other rows are unchanged. Affected windows are audited
    in full and published if their latest run succeeded. No other windows are written.

    Returns:
        One row per affected window, with the number of payloads ``recovered`` and a ``published`` flag.
    """
    quarantined_df = warehouse.quarantine.read(windows)
    recovered_df = checkpoint_rows(
        first_per_key(
            repair_events(quarantined_df),
            QUARANTINE_KEY,
            ["source_loaded_at", "batch_id"],
        )
    )
    restaged = partition_values(recovered_df)
    _release_to_staging(recovered_df.drop("repairs"), restaged, warehouse)
    remaining_df = quarantined_df.filter(is_in("job_run_id", restaged)).join(
        recovered_df, QUARANTINE_KEY, "left_anti"
    )
    warehouse.quarantine.overwrite(
        remaining_df, emptied=restaged - partition_values(remaining_df)
    )
    published = promote(warehouse, restaged & get_ready_windows(warehouse), limits)
    counts_df = count_rows_per_table("job_run_id", recovered=recovered_df)
    return counts_df.withColumn("published", is_in("job_run_id", published))


def repair(quarantined_df: DataFrame, target: ReplaceableTable) -> None:
    """Overwrite the quarantined windows in ``target`` with their repaired events, clearing windows that have none.

    This previews what :func:`recover` would repair, without modifying the quarantine table.
    """
    events_df = checkpoint_rows(recover_events(quarantined_df))
    target.ensure().overwrite(
        events_df,
        emptied=partition_values(quarantined_df) - partition_values(events_df),
    )


def _get_latest_records(quarantined_df: DataFrame) -> DataFrame:
    return first_per_key(
        quarantined_df,
        QUARANTINE_KEY,
        [desc("quarantined_at"), "loaded_at", "batch_id"],
    )


def _release_to_staging(
    released_df: DataFrame, windows: set[str], warehouse: Warehouse
) -> DataFrame:
    """Add released rows to their ``windows`` in staging, skipping existing rows, and return the rows added.

    Publishing overwrites an entire window, so a window already promoted to prod is restaged in full. Otherwise the
    next publish would leave it with only the released rows.
    """
    staging = warehouse.staging
    versions = warehouse.latest_versions(windows)
    existing_df = staging.store.read_versions(versions)
    added_df = checkpoint_rows(
        released_df.join(
            existing_df.select(*QUARANTINE_KEY).distinct(), QUARANTINE_KEY, "left_anti"
        )
    )
    if affected_windows := partition_values(added_df):
        staging.overwrite(
            existing_df.filter(is_in("job_run_id", affected_windows)).unionByName(
                added_df
            )
        )
    staging.point_at(
        {
            window: versions[window]
            for window in set(versions) - set(staging.versions(versions))
        }
    )
    return added_df

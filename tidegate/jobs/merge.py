"""Incremental upserts into tables that keep one current row per key.

Small tables use copy-on-write: the affected partitions are rewritten. Large tables use merge-on-read: each increment
is appended as a new segment, rows are deduplicated on read, and segments are compacted periodically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tidegate import schemas
from tidegate.functions.literals import is_in
from tidegate.operators.groups import first_per_key, prune_by_id_ranges
from tidegate.operators.run_state import newest_first
from tidegate.session import cached, checkpoint_rows
from tidegate.sources.pieces import SegmentedTable
from tidegate.sources.tables import ReplaceableTable, partition_values


def merge_by_key(
    table: ReplaceableTable,
    updates_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
) -> None:
    """Upsert ``updates_df``, keeping the first existing or incoming row per key according to ``order_by``.

    The key must determine the partition and the cluster. Only partitions with incoming rows are read and
    rewritten.
    """
    with cached(
        _build_merge_candidates(table, updates_df, key, order_by)
    ) as incoming_df:
        if partitions := partition_values(incoming_df, table.layout.partition):
            # Each key now has at most two rows, so one shuffle by cluster serves both the merge and the write.
            union_df = incoming_df.unionByName(table.read(partitions)).withColumn(
                "_group", table.layout.group
            )
            table.overwrite(
                first_per_key(
                    union_df.repartition("_group"), ["_group", *key], order_by
                ),
                clustered=True,
            )


def merge_windows_by_month(
    table: ReplaceableTable,
    updates_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
) -> None:
    """Upsert like :func:`merge_by_key`, into a month-partitioned table whose key includes ``job_run_id``.

    If all incoming windows are new, the rows are appended. Otherwise the affected months are rewritten, and only the
    incoming windows are shuffled. The month is derived from a non-key timestamp, so a key can move between
    partitions; a partition left empty as a result is dropped.
    """
    month_col = table.layout.partition
    with cached(
        _build_merge_candidates(table, updates_df, key, order_by)
    ) as incoming_df:
        incoming_window_months = _collect_window_months(incoming_df, month_col)
        windows = {window for window, _ in incoming_window_months}
        is_affected = is_in("job_run_id", windows)
        existing_window_months = _collect_window_months(
            table.read().filter(is_affected), month_col
        )
        if not existing_window_months:
            table.append(incoming_df, clustered=True)
            return
        months = {month for _, month in incoming_window_months | existing_window_months}
        existing_df = table.read(months)
        deduplicated_df = first_per_key(
            incoming_df.unionByName(existing_df.filter(is_affected)), key, order_by
        )
        merged_df = deduplicated_df.unionByName(existing_df.filter(~is_affected))
        may_move = len(incoming_window_months | existing_window_months) > len(windows)
        table.overwrite(
            merged_df,
            months - partition_values(merged_df, month_col) if may_move else (),
            clustered=True,
        )


def _collect_window_months(df: DataFrame, month_col: str) -> set[tuple[str, str]]:
    return set(map(tuple, df.select("job_run_id", month_col).distinct().collect()))


def _build_merge_candidates(
    table: ReplaceableTable,
    updates_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    projected_df = updates_df.select(*table.ensure().layout.schema.names)
    return table.layout.with_partition(first_per_key(projected_df, key, order_by))


def merge_statistics(table: ReplaceableTable, attempts_df: DataFrame) -> None:
    """Upsert run statistics, keeping the latest attempt per window regardless of merge order."""
    priority_cols = [
        "job_run_id",
        "created_at",
        "status",
        "rows_read",
        "rows_quarantined",
        "window_start",
    ]
    remaining_cols = [
        name for name in schemas.RUN_STATISTICS.names if name not in priority_cols
    ]
    merge_windows_by_month(
        table,
        attempts_df,
        ["job_run_id"],
        newest_first(*priority_cols[3:], *remaining_cols),
    )


def archive_quarantine(archive: SegmentedTable, quarantined_df: DataFrame) -> None:
    """Archive the latest row per window and payload in a monthly table, for retention beyond a few weeks."""
    archive.add_piece(quarantined_df, archive.next_number(), clustered=True)


def merge_events(table: SegmentedTable, events_df: DataFrame) -> None:
    """Upsert events, keeping the most recently loaded row per id. On a tie, the incoming row takes precedence."""
    table.add_piece(events_df, table.next_number())


def upsert_events(table: SegmentedTable, events_df: DataFrame) -> DataFrame:
    """Run :func:`merge_events` and return the ``action`` per incoming id: ``inserted``, ``updated`` or ``kept``."""
    incoming_df = events_df.groupBy("id").agg(
        F.max("source_loaded_at").alias("offered_at")
    )
    buckets = partition_values(
        table.layout.with_partition(events_df), table.layout.partition
    )
    stored_at = col("source_loaded_at")
    action = (
        when(stored_at.isNull(), "inserted")
        .when(col("offered_at") >= stored_at, "updated")
        .otherwise("kept")
    )
    existing_df = prune_by_id_ranges(table.ensure().read(buckets), events_df)
    actions_df = checkpoint_rows(
        incoming_df.join(existing_df, "id", "left").select("id", action.alias("action"))
    )
    merge_events(table, events_df)
    return actions_df

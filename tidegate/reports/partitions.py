"""Reports on the number of live partitions in each table.

Each window has its own partition, or 144 per day. Publishing and retention must keep the partition count low.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tidegate.functions.instants import require_timezone
from tidegate.functions.literals import literal_rows
from tidegate.operators.audit import DEFAULT_LIMITS, AuditLimits, audit_windows
from tidegate.operators.run_state import get_window_states
from tidegate.sources import layouts

_LAYOUTS = {
    "raw": layouts.RAW,
    "staging": layouts.EVENTS,
    "quarantine": layouts.QUARANTINE,
    "statistics": layouts.STATISTICS,
    "prod": layouts.EVENTS,
}


def summarize_partitions(
    tables: Mapping[str, DataFrame],
    now: datetime,
    retention: timedelta,
    catalog_partitions: Mapping[str, Collection[str]] | None = None,
    limits: AuditLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Summarize each table that has partitions: their count, range and size, and how many are overdue for removal.

    A staged window is overdue if its last run succeeded and it passes the audit; other staged windows are held back
    and must be retained. A quarantined window is overdue once its latest row is older than ``retention``.

    Args:
        tables: DataFrames keyed by table name: raw, staging, quarantine, statistics and prod.
        catalog_partitions: Each table's partitions in the catalog. Those without rows count as empty and overdue.
    """
    states = get_window_states(tables["statistics"])
    audited = audit_windows(tables["staging"], limits=limits).join(
        states, "job_run_id", "left"
    )
    is_publishable = coalesce(col("done") & col("passed"), lit(False))
    is_expired = F.max("quarantined_at") < lit(require_timezone(now) - retention)

    def get_partition_stats(name: str) -> DataFrame:
        layout, df = _LAYOUTS[name], tables[name]
        if name == "staging":
            non_empty = audited.select(
                "job_run_id", "row_count", is_publishable, ~is_publishable
            )
        else:
            is_overdue = is_expired if name == "quarantine" else lit(False)
            non_empty = (
                layout.with_partition(df)
                .groupBy(layout.partition)
                .agg(count("*"), is_overdue, lit(False))
            )
        listed = literal_rows(
            df.sparkSession,
            "partition",
            sorted((catalog_partitions or {}).get(name, ())),
            "string",
        )
        stats = non_empty.toDF("partition", "rows", "overdue", "held_back").join(
            listed, "partition", "full"
        )
        return stats.fillna({"rows": 0, "overdue": True}).withColumn(
            "table_name", lit(name)
        )

    return (
        reduce(DataFrame.union, map(get_partition_stats, _LAYOUTS))
        .groupBy("table_name")
        .agg(
            count("*").alias("partitions"),
            F.min("partition").alias("oldest_partition"),
            F.max("partition").alias("newest_partition"),
            F.sum("rows").alias("row_count"),
            F.max("rows").alias("largest_partition_rows"),
            count_if("overdue").alias("overdue_partitions"),
            count_if("held_back").alias("held_back_partitions"),
            count_if(col("rows") == 0).alias("empty_partitions"),
        )
    )

"""Derive each window's current state from its latest row in the run attempt log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, struct

from tidegate.functions.windows import slot_id, timestamp_to_slot
from tidegate.operators.groups import first_per_key

SUCCESS = "success"
FAILED = "failed"


def is_success() -> Column:
    """Return whether a statistics row records a successful run."""
    return col("status") == SUCCESS


def get_window_states(statistics: DataFrame) -> DataFrame:
    """Return one row per attempted window, marked ``done`` if all rows with its latest timestamp are successes.

    A later failure resets ``done`` to false.
    """
    latest = F.max(struct("created_at", (~is_success()).alias("failed")))
    return statistics.groupBy("job_run_id").agg((~latest["failed"]).alias("done"))


def newest_first(*tie_breakers: str) -> list[Column]:
    """Return the sort order for attempts: latest first, failure before success, then ``tie_breakers`` descending."""
    return [desc("created_at"), asc("status"), *map(desc, tie_breakers)]


def get_latest_attempts(statistics: DataFrame) -> DataFrame:
    """Return each window's latest statistics row, regardless of status, with its count of distinct ``attempts``."""
    metric_cols = (
        "run_completed_at",
        "rows_read",
        "rows_written_staging",
        "rows_quarantined",
        "latency_seconds",
        "error_message",
    )
    attempts = statistics.select("job_run_id", "created_at", "status", *metric_cols)
    attempt_counts = (
        statistics.distinct().groupBy("job_run_id").agg(count("*").alias("attempts"))
    )
    return first_per_key(attempts, ["job_run_id"], newest_first(*metric_cols)).join(
        attempt_counts, "job_run_id"
    )


def get_latest_successes(statistics: DataFrame, *metric_cols: str) -> DataFrame:
    """Return ``created_at`` and ``metric_cols`` for each window's latest success. The highest metrics break ties."""
    latest = F.max(struct("created_at", *metric_cols)).alias("newest")
    return (
        statistics.filter(is_success())
        .groupBy("job_run_id")
        .agg(latest)
        .select("job_run_id", "newest.*")
    )


def find_windows_with_late_rows(raw_df: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return windows that now have more raw rows than their last successful run read. Payloads are not scanned."""
    row_counts = raw_df.groupBy(timestamp_to_slot("loaded_at").alias("slot")).agg(
        count("*").alias("rows_now")
    )
    return (
        get_latest_successes(statistics, "rows_read")
        .withColumnRenamed("created_at", "last_success_at")
        .join(
            row_counts.select(slot_id(col("slot")).alias("job_run_id"), "rows_now"),
            "job_run_id",
        )
        .withColumn("late_rows", col("rows_now") - col("rows_read"))
        .filter(col("late_rows") > 0)
    )

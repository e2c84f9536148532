"""Dataset-level quality checks that a staged window must pass before it is published."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    size,
    when,
)


@dataclass(frozen=True)
class AuditLimits:
    """Audit thresholds. Limits are inclusive, so a window exactly on a limit passes."""

    min_distinct_id_ratio: float = 0.9
    max_empty_message_ratio: float = 0.05


DEFAULT_LIMITS = AuditLimits()


def audit_windows(
    staged: DataFrame, *more_metrics: Column, limits: AuditLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each window's row count, distinct id and missing value ratios, and audit result.

    Validation keeps nulls out of staging, so missing values are empty strings. ``more_metrics`` are additional
    aggregates to compute in the same pass.
    """

    def empty_ratio(column: str) -> Column:
        return count_if(col(column) == "") / count("*")

    metrics_df = staged.groupBy("job_run_id").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        (count_distinct("id") / count("*")).alias("distinct_id_ratio"),
        empty_ratio("event_type").alias("empty_type_ratio"),
        empty_ratio("event_ts").alias("empty_ts_ratio"),
        empty_ratio("message").alias("empty_message_ratio"),
        *more_metrics,
    )
    failed_checks = array(
        when(col("distinct_id_ratio") < limits.min_distinct_id_ratio, "distinct_ids"),
        when(
            col("empty_message_ratio") > limits.max_empty_message_ratio,
            "empty_messages",
        ),
    )
    audited_df = metrics_df.withColumn("failed_checks", array_compact(failed_checks))
    return audited_df.withColumn("passed", size("failed_checks") == 0)

"""Operational reports for the staging job: run health, unfinished windows and input volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from tidegate.functions.instants import utc_date
from tidegate.functions.windows import Windows, slot_id, timestamp_to_slot, slot_start
from tidegate.operators.groups import first_per_key, percentiles_by_rank
from tidegate.operators.numbering import number_rows
from tidegate.operators.run_state import is_success, get_window_states


def summarize_daily_health(statistics: DataFrame) -> DataFrame:
    """Summarize attempts, failures, the most frequently failing step and latency by window start date."""
    attempts = statistics.distinct().withColumn("run_date", utc_date("window_start"))
    totals = attempts.groupBy("run_date").agg(
        count("*").alias("attempts"),
        count_distinct("job_run_id").alias("windows"),
        count_if(~is_success()).alias("failed_attempts"),
    )
    failures_with_message = attempts.filter(
        ~is_success() & col("error_message").isNotNull()
    )
    error_counts = failures_with_message.groupBy(
        "run_date", col("error_message").alias("top_error")
    ).count()
    top_errors = first_per_key(
        error_counts, ["run_date"], [desc("count"), "top_error"]
    ).drop("count")
    successes = attempts.filter(is_success())
    latencies = percentiles_by_rank(
        successes, ["run_date"], "latency_seconds", p50_latency=50, p95_latency=95
    )
    return totals.join(top_errors, "run_date", "left").join(
        latencies.drop("row_count"), "run_date", "left"
    )


def find_unfinished_ranges(statistics: DataFrame, expected: Windows) -> DataFrame:
    """Group the ``expected`` windows that never ran or whose latest attempt failed into contiguous replay ranges."""
    slot = col("slot")
    expected_slots = expected.slot_rows(statistics.sparkSession).withColumn(
        "job_run_id", slot_id(slot)
    )
    states = expected_slots.join(get_window_states(statistics), "job_run_id", "left")
    unfinished = number_rows(
        states.filter(~col("done").eqNullSafe(True)), ["slot"], "place"
    ).rows
    ranges = unfinished.groupBy((slot - col("place")).alias("stretch")).agg(
        slot_start(F.min(slot)).alias("range_start"),
        slot_start(F.max(slot) + 1).alias("range_end"),
        count("*").alias("windows"),
        count_if(col("done").isNull()).alias("never_run"),
        count("done").alias("failed"),
    )
    return ranges.drop("stretch")


def compute_volume_trend(
    raw: DataFrame, expected: Windows, lookback: int = 12, factor: float = 3
) -> DataFrame:
    """Compare each expected or non-empty window's row count with the median of the previous ``lookback`` windows.

    Each count is exploded to the following windows. This avoids a global sort, and empty windows count as 0 without
    needing a row of their own.
    """
    counts = raw.groupBy(timestamp_to_slot("loaded_at").alias("slot")).count()
    exploded = counts.select(
        "slot", "count", explode(sequence(lit(0), lit(lookback))).alias("ahead")
    )
    placeholders = expected.slot_rows(raw.sparkSession).select("slot", lit(0), lit(0))
    is_current = col("ahead") == 0
    window_counts = (
        exploded.union(placeholders)
        .groupBy((col("slot") + col("ahead")).alias("slot"))
        .agg(
            F.sum(when(is_current, col("count"))).alias("row_count"),
            collect_list(when(~is_current, col("count"))).alias("earlier"),
        )
        .filter(col("row_count").isNotNull())
    )
    prior_counts = sort_array(
        concat("earlier", array_repeat(lit(0), lookback - size("earlier")))
    )
    median = (prior_counts[(lookback - 1) // 2] + prior_counts[lookback // 2]) / 2
    row_count = col("row_count")
    baseline = col("baseline")
    verdict = (
        when(baseline == 0, "unknown")
        .when(row_count > factor * baseline, "spike")
        .when(factor * row_count < baseline, "drop")
        .otherwise("normal")
    )
    trend = window_counts.select(
        slot_id(col("slot")).alias("job_run_id"), row_count, median.alias("baseline")
    )
    return trend.withColumn("verdict", verdict)

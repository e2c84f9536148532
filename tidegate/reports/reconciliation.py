"""Reports that reconcile row counts across the raw table, the downstream tables and the run statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    least,
    lit,
    when,
)

from tidegate.functions.aggregates import sum_where
from tidegate.functions.windows import enclosing_periods, timestamp_to_slot, slot_start
from tidegate.operators.groups import count_rows_per_table
from tidegate.operators.routing import route
from tidegate.operators.run_state import get_latest_successes
from tidegate.operators.validation import validate


def roll_up_quality(raw: DataFrame) -> DataFrame:
    """Count raw rows as staged, quarantined or dropped as quarantine duplicates, per window, hour, day and month."""
    validated = validate(raw).select(
        timestamp_to_slot("loaded_at").alias("slot"),
        "batch_id",
        "valid",
        when(~col("valid"), col("hashed_json")).alias("bad_hash"),
    )
    is_batch_level = grouping("batch_id") == 0
    counts = validated.groupingSets(
        [["slot", "batch_id"], ["slot", "bad_hash"]], "slot", "batch_id", "bad_hash"
    ).agg(
        when(is_batch_level, count("*")).alias("read"),
        when(is_batch_level, count_if("valid")).alias("staged"),
    )
    # Aggregate each window's invalid payloads into one row with a null batch_id before exploding by rollup level.
    batch_counts = counts.groupBy("slot", "batch_id").agg(
        F.sum("read").alias("read"),
        F.sum("staged").alias("staged"),
        count("bad_hash").alias("quarantined"),
    )
    read_count = F.sum("read")
    staged_count = F.sum("staged")
    quarantined_count = F.sum("quarantined")
    return (
        batch_counts.select(
            "*",
            enclosing_periods(
                slot_start(col("slot")), ["window", "hour", "day", "month"]
            ),
        )
        .groupBy("level", "period_start")
        .agg(
            read_count.alias("rows_read"),
            staged_count.alias("staged_rows"),
            quarantined_count.alias("quarantined_rows"),
            (read_count - staged_count - quarantined_count).alias("collapsed_rows"),
            count_distinct("batch_id").alias("batches"),
            ((read_count - staged_count) / read_count).alias("invalid_ratio"),
        )
    )


def reconcile_with_raw(
    raw: DataFrame, staged: DataFrame, quarantined: DataFrame, since: str
) -> DataFrame:
    """Count each window's missing and surplus rows in staging and quarantine, compared with its raw rows.

    ``since`` is the first ``job_run_id`` that ``raw`` covers. Earlier stored windows without raw rows are excluded.
    """

    def tag_rows(df: DataFrame, in_staging: Column, is_expected: bool) -> DataFrame:
        return df.select(
            "job_run_id",
            "hashed_json",
            in_staging.alias("in_staging"),
            when(in_staging, col("batch_id")).alias("batch_id"),
            lit(is_expected).alias("expected"),
        )

    in_staging = col("in_staging")
    raw_count = count_if("expected")
    payload_counts = (
        tag_rows(route(raw), col("valid"), True)
        .union(tag_rows(staged, lit(True), False))
        .union(tag_rows(quarantined, lit(False), False))
        .groupBy("job_run_id", "in_staging", "batch_id", "hashed_json")
        .agg(
            when(in_staging, raw_count)
            .otherwise(least(raw_count, lit(1)))
            .alias("due"),
            count_if(~col("expected")).alias("stored"),
        )
    )

    def sum_positive(in_table: Column, difference: Column) -> Column:
        return sum_where(in_table & (difference > 0), difference)

    shortfall = col("due") - col("stored")
    windows = payload_counts.groupBy("job_run_id").agg(
        sum_positive(in_staging, shortfall).alias("missing_staged"),
        sum_positive(in_staging, -shortfall).alias("surplus_staged"),
        sum_positive(~in_staging, shortfall).alias("missing_quarantined"),
        sum_positive(~in_staging, -shortfall).alias("surplus_quarantined"),
        bool_or(shortfall != 0).alias("needs_replay"),
        bool_or(col("due") > 0).alias("has_raw_rows"),
    )
    return windows.filter(col("has_raw_rows") | (col("job_run_id") >= since)).drop(
        "has_raw_rows"
    )


def reconcile_with_statistics(
    statistics: DataFrame,
    staged: DataFrame,
    published: DataFrame,
    quarantined: DataFrame,
) -> DataFrame:
    """Compare each staged or published window's row counts with those reported by its latest successful run."""
    counts = count_rows_per_table(
        "job_run_id", staged=staged, published=published, stored_quarantined=quarantined
    )
    comparison = (
        counts.filter(col("staged") + col("published") > 0)
        .join(
            get_latest_successes(
                statistics, "rows_written_staging", "rows_quarantined"
            ),
            "job_run_id",
            "left",
        )
        .select(
            "job_run_id",
            when(col("staged") > 0, col("staged"))
            .otherwise(col("published"))
            .alias("stored_rows"),
            "stored_quarantined",
            col("rows_written_staging").alias("reported_rows"),
            col("rows_quarantined").alias("reported_quarantined"),
        )
    )
    counts_match = array("stored_rows", "stored_quarantined") == array(
        "reported_rows", "reported_quarantined"
    )
    status = (
        when(col("reported_rows").isNull(), "unreported")
        .when(counts_match, "match")
        .otherwise("mismatch")
    )
    return comparison.withColumn("verdict", status)

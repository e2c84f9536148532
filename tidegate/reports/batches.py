"""Batch-level reports, with one row per producer run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    octet_length,
    sort_array,
    unix_micros,
    when,
)

from tidegate.functions.aggregates import sum_where
from tidegate.functions.instants import parse_iso_timestamp
from tidegate.functions.windows import slot_id, timestamp_to_slot
from tidegate.operators.defects import with_defect_flags
from tidegate.operators.numbering import number_rows
from tidegate.operators.payloads import with_field


def summarize_batches(raw: DataFrame) -> DataFrame:
    """Return each batch's load time, window and size, numbered chronologically in ``run_no``."""
    batches = raw.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        slot_id(timestamp_to_slot(F.min("loaded_at"))).alias("job_run_id"),
        count("*").alias("row_count"),
        count_distinct("hashed_json").alias("distinct_payloads"),
        F.sum(octet_length("data")).alias("data_bytes"),
    )
    return number_rows(batches, ["loaded_at", "batch_id"], "run_no").rows


def count_defects(raw: DataFrame) -> DataFrame:
    """Count each known defect per batch. Retry duplicates are counted separately and excluded from defect counts."""
    defect_cols = (
        "not_object",
        "null_message",
        "missing_event_ts",
        "renamed_event_type",
        "extra_user_id",
    )
    grouped = with_defect_flags(raw).groupBy(
        "batch_id", "hashed_json", "id", *defect_cols
    )
    distinct_rows = grouped.agg(count("*").alias("copies"))
    return distinct_rows.groupBy("batch_id").agg(
        F.sum("copies").alias("row_count"),
        (F.sum("copies") - count("*")).alias("retry_rows"),
        *[count_if(defect).alias(defect) for defect in defect_cols],
        (count("id") - count_distinct("id")).alias("duplicate_id"),
    )


def check_defect_routing(
    raw: DataFrame, staged: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Check that batches with injected defects were routed correctly to staging and quarantine.

    Rows with a null message, a missing timestamp or a renamed event type belong in quarantine, deduplicated by
    payload. All other rows belong in staging, including those with a duplicate id or an extra key. Counts are compared
    per payload: ``missing_rows`` are expected but absent, and ``misplaced_rows`` are present but unexpected.
    """
    is_invalid = (
        col("null_message") | col("missing_event_ts") | col("renamed_event_type")
    )
    group_keys = ["batch_id", "hashed_json"]
    labeled_dfs = [
        with_defect_flags(raw).select(
            *group_keys, when(is_invalid, "faulty").otherwise("sound").alias("place")
        ),
        staged.select(*group_keys, lit("staged")),
        quarantined.select(*group_keys, lit("quarantined")),
    ]
    labels = ("sound", "faulty", "staged", "quarantined")
    valid_count, invalid_count, staged_count, quarantined_count = map(col, labels)
    count_diffs = [
        staged_count - valid_count,
        quarantined_count - least(invalid_count, lit(1)),
    ]
    misplaced, missing = (
        F.sum(sum(greatest(sign * diff, lit(0)) for diff in count_diffs))
        for sign in (1, -1)
    )
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy(*group_keys)
        .agg(*[count_if(col("place") == label).alias(label) for label in labels])
        .groupBy("batch_id")
        .agg(
            F.sum(valid_count + invalid_count).alias("loaded_rows"),
            F.sum(invalid_count).alias("faulty_rows"),
            count_if(invalid_count > 0).alias("faulty_payloads"),
            F.sum(staged_count).alias("staged_rows"),
            F.sum(quarantined_count).alias("quarantined_rows"),
            misplaced.alias("misplaced_rows"),
            missing.alias("missing_rows"),
            (misplaced + missing == 0).alias("as_expected"),
        )
    )


def check_event_timestamps(raw: DataFrame) -> DataFrame:
    """Compare each batch's ``event_ts`` values with its load time, which they are expected to equal."""
    # A batch has very few distinct timestamps, so aggregate before parsing.
    timestamp_counts = (
        with_field(raw, "event_ts").groupBy("batch_id", "loaded_at", "event_ts").count()
    )
    event_ts, lag = col("event_ts"), col("lag")
    return (
        timestamp_counts.withColumn(
            "lag", unix_micros("loaded_at") - unix_micros(parse_iso_timestamp(event_ts))
        )
        .groupBy("batch_id")
        .agg(
            sum_where(event_ts.isNotNull(), "count").alias("stamped_rows"),
            sum_where(event_ts.isNotNull() & lag.isNull(), "count").alias(
                "unparsed_rows"
            ),
            sum_where(lag == 0, "count").alias("on_time_rows"),
            sum_where(lag > 0, "count").alias("late_rows"),
            sum_where(lag < 0, "count").alias("future_rows"),
            count_distinct(event_ts).alias("distinct_stamps"),
            F.max(lag).alias("max_lag_micros"),
        )
    )


def trace_batch_lineage(
    raw: DataFrame, staged: DataFrame, quarantined: DataFrame, published: DataFrame
) -> DataFrame:
    """Return each batch's row counts in the four tables and the windows it was written to."""
    tables = {
        "raw_rows": raw.select(
            "batch_id", "loaded_at", lit(None).cast("string").alias("job_run_id")
        ),
        "staged_rows": staged.select("batch_id", "source_loaded_at", "job_run_id"),
        "quarantined_rows": quarantined.select("batch_id", "loaded_at", "job_run_id"),
        "published_rows": published.select(
            "batch_id", "source_loaded_at", "job_run_id"
        ),
    }
    combined = reduce(
        DataFrame.union,
        (df.withColumn("table", lit(name)) for name, df in tables.items()),
    )
    per_window = combined.groupBy("batch_id", "job_run_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        *[count_if(col("table") == name).alias(name) for name in tables],
    )
    return per_window.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        *[F.sum(name).alias(name) for name in tables],
        sort_array(collect_list("job_run_id")).alias("job_run_ids"),
    )

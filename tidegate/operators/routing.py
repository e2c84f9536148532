"""Transform validated envelopes into rows for the staging, quarantine and statistics tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tidegate import schemas
from tidegate.functions.aggregates import sum_where
from tidegate.functions.windows import slot_id, timestamp_to_slot
from tidegate.operators.groups import first_per_key
from tidegate.operators.validation import validate

# Deduplication key for quarantine. The hash comes first because its prefix resolves almost all sort comparisons.
QUARANTINE_KEY = ["hashed_json", "job_run_id"]
# Placeholder window id for invalid rows, so that a sorted write puts them in a few files, separate from valid rows.
REJECTED = "rejected"


def route(envelopes: DataFrame) -> DataFrame:
    """Assign raw envelopes to windows by load time and validate them."""
    return validate(envelopes.withColumn("job_run_id", _load_time_window_id()))


@cache
def _load_time_window_id() -> Column:
    return slot_id(timestamp_to_slot("loaded_at"))


def staging_rows(routed_df: DataFrame) -> DataFrame:
    """Return flattened valid rows with lineage columns. Duplicate rows and ids are kept; extra keys are dropped."""
    return routed_df.filter("valid").select(
        "event.*",
        "hashed_json",
        "batch_id",
        col("loaded_at").alias("source_loaded_at"),
        "job_run_id",
        current_timestamp().alias("processed_at"),
    )


def select_valid_events(envelopes: DataFrame) -> DataFrame:
    """Return the decoded events from valid envelopes, with lineage columns but no window id."""
    return staging_rows(route(envelopes)).select(*schemas.EVENT.names)


def findings(routed_df: DataFrame) -> DataFrame:
    """Select the columns needed for quarantine and statistics: ``job_run_id``, ``extra_keys`` and ``rejected``.

    ``rejected`` holds the envelope and its errors for invalid rows, and is null otherwise. Valid rows therefore take
    only a few bytes, which keeps the result small enough to cache.
    """
    rejected = when(~col("valid"), struct(*schemas.ENVELOPE.names, "errors"))
    return routed_df.select("job_run_id", "extra_keys", rejected.alias("rejected"))


def to_routed_schema(routed_df: DataFrame) -> DataFrame:
    """Project valid and invalid rows to a common schema so that they can be written in one pass.

    Valid rows have their staging columns. Invalid rows have ``job_run_id`` set to ``REJECTED``.
    """
    is_valid = col("valid")
    return routed_df.select(
        *(
            when(is_valid, col("event")[name]).alias(name)
            for name in routed_df.schema["event"].dataType.names
        ),
        "hashed_json",
        "batch_id",
        col("loaded_at").alias("source_loaded_at"),
        when(is_valid, col("job_run_id")).otherwise(REJECTED).alias("job_run_id"),
        current_timestamp().alias("processed_at"),
        "extra_keys",
        when(~is_valid, col("data")).alias("data"),
        "errors",
    )


def extract_routed_findings(stored_df: DataFrame) -> DataFrame:
    """Extract :func:`findings` from the output of :func:`to_routed_schema` without revalidating it."""
    is_valid = col("job_run_id") != REJECTED
    window_id = when(is_valid, col("job_run_id")).otherwise(_load_time_window_id())
    envelopes = stored_df.withColumnRenamed("source_loaded_at", "loaded_at")
    return findings(envelopes.withColumns({"valid": is_valid, "job_run_id": window_id}))


def error_columns() -> dict[str, Column]:
    """Return the quarantine table columns derived from ``errors``."""
    return {"validation_errors": to_json("errors"), "error_count": size("errors")}


def quarantine_rows(findings_df: DataFrame) -> DataFrame:
    """Build quarantine rows from :func:`findings`, keeping the earliest copy of each invalid payload per window."""
    rejected_df = findings_df.filter(col("rejected").isNotNull()).select(
        "job_run_id", "rejected.*"
    )
    deduplicated_df = first_per_key(
        rejected_df, QUARANTINE_KEY, ["loaded_at", "batch_id"]
    )
    quarantine_df = deduplicated_df.withColumns(
        {**error_columns(), "quarantined_at": current_timestamp()}
    )
    return quarantine_df.select(*schemas.QUARANTINED_EVENT.names)


def count_findings_by_window(findings_df: DataFrame) -> DataFrame:
    """Count the rows of :func:`findings` by window, invalid payload hash and extra key."""
    exploded_df = findings_df.select(
        "job_run_id",
        when(
            col("rejected").isNotNull(), coalesce("rejected.hashed_json", lit(""))
        ).alias("bad_hash"),
        posexplode_outer("extra_keys").alias("key_no", "key_name"),
    )
    is_first_key = coalesce("key_no", lit(0)) == 0
    return exploded_df.groupBy("job_run_id", "bad_hash", "key_name").agg(
        count_if(is_first_key).alias("row_count")
    )


def merge_finding_counts(counts_df: DataFrame) -> DataFrame:
    """Sum the finding counts from separate batches."""
    return counts_df.groupBy("job_run_id", "bad_hash", "key_name").agg(
        F.sum("row_count").alias("row_count")
    )


def window_counts(counts_df: DataFrame) -> DataFrame:
    """Compute the metrics for each window's statistics row. Quarantined rows are counted after deduplication."""
    return counts_df.groupBy("job_run_id").agg(
        F.sum("row_count").alias("rows_read"),
        sum_where(col("bad_hash").isNull(), "row_count").alias("rows_written_staging"),
        count("bad_hash").alias("rows_quarantined"),
        sort_array(collect_set("key_name")).alias("unexpected_columns"),
    )

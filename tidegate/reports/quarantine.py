"""Reports on the quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    lit,
    try_variant_get,
    when,
)

from tidegate.functions.instants import utc_date
from tidegate.functions.json_values import ARRAY, as_string
from tidegate.operators.groups import attach, prune_by_id_ranges
from tidegate.operators.payloads import identified, parse_json_column
from tidegate.session import checkpoint_rows


def summarize_errors(quarantined: DataFrame) -> DataFrame:
    """Count stored validation errors by load day, type and field. An unparseable error list counts as an error."""
    error = col("error")

    def extract_string(path: str) -> Column:
        return coalesce(as_string(try_variant_get(error, path, "variant")), lit(""))

    return (
        parse_json_column(quarantined, col("validation_errors"), "stored_errors", ARRAY)
        .withColumn("error", explode_outer("stored_errors"))
        .select(
            utc_date("loaded_at").alias("load_date"),
            when(error.isNull(), "unreadable")
            .otherwise(extract_string("$.type"))
            .alias("error_type"),
            extract_string("$.loc[0]").alias("field"),
            "hashed_json",
            "batch_id",
            "job_run_id",
        )
        .groupBy("load_date", "error_type", "field")
        .agg(
            count("*").alias("errors"),
            count_distinct("hashed_json").alias("payloads"),
            count_distinct("batch_id").alias("batches"),
            count_distinct("job_run_id").alias("windows"),
        )
    )


def find_recurring_payloads(quarantined: DataFrame) -> DataFrame:
    """Return payloads quarantined in more than one window, which per-window deduplication cannot catch."""
    recurring = (
        quarantined.groupBy("hashed_json")
        .agg(
            count_distinct("job_run_id").alias("windows"),
            count_distinct("batch_id").alias("batches"),
            count("*").alias("row_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(col("windows") > 1)
    )
    # Join the payload text back for the few recurring payloads only, keeping it out of the distinct aggregation.
    with_data = attach(
        quarantined.select("hashed_json", "data"), recurring, ["hashed_json"]
    )
    metric_cols = recurring.columns[1:]
    deduplicated = with_data.groupBy("hashed_json", *metric_cols).agg(
        F.min("data").alias("data")
    )
    return deduplicated.select("hashed_json", "data", *metric_cols)


def get_id_resolution_status(
    quarantined: DataFrame, staged: DataFrame, published: DataFrame
) -> DataFrame:
    """Mark each quarantined id ``published`` or ``staged`` if a valid row was loaded later, and ``open`` otherwise."""
    rejected = checkpoint_rows(
        identified(quarantined)
        .groupBy("id")
        .agg(
            count_distinct("hashed_json").alias("payloads"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )
    valid = staged.select("id", "source_loaded_at", lit(False).alias("in_prod")).union(
        published.select("id", "source_loaded_at", lit(True))
    )
    # Pre-aggregate to reduce skew: an id that stops incrementing fills whole batches, each with a single load time.
    loads = (
        prune_by_id_ranges(valid, rejected)
        .groupBy("id", "source_loaded_at")
        .agg(bool_or("in_prod").alias("in_prod"))
    )
    resolved = (
        attach(loads, rejected.select("id", "first_loaded_at"), ["id"])
        .filter(col("source_loaded_at") > col("first_loaded_at"))
        .groupBy("id")
        .agg(
            F.min("source_loaded_at").alias("resolved_at"),
            bool_or("in_prod").alias("in_prod"),
        )
    )
    state = (
        when(col("in_prod"), "published")
        .when(~col("in_prod"), "staged")
        .otherwise("open")
    )
    return (
        rejected.join(resolved, "id", "left").withColumn("state", state).drop("in_prod")
    )

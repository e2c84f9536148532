"""Data quality reports and prod comparisons for staged windows, supplementing the pre-publish audit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    char_length,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    floor,
    least,
    lit,
    right,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tidegate import schemas
from tidegate.contract import EVENT_TYPES
from tidegate.functions.aggregates import sum_where
from tidegate.functions.instants import parse_iso_timestamp, require_timezone
from tidegate.functions.literals import is_in
from tidegate.operators.audit import DEFAULT_LIMITS, AuditLimits, audit_windows
from tidegate.operators.groups import attach, prune_by_id_ranges
from tidegate.operators.run_state import get_window_states
from tidegate.sources.tables import partition_values

_UTC_OFFSET = r"(Z|[+-]00:00)\z"
_MINUTE_MICROS = 60_000_000


def _filter_to_staged_windows(published: DataFrame, staged: DataFrame) -> DataFrame:
    """Filter published rows to the staged windows, using literal window ids so the scan can prune the rest."""
    return published.filter(is_in("job_run_id", partition_values(staged)))


def summarize_backlog(
    staged: DataFrame,
    published: DataFrame,
    statistics: DataFrame,
    now: datetime,
    limits: AuditLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Report the age of each window still in staging and what, if anything, blocks it from being published."""
    age_micros = unix_micros(lit(require_timezone(now))) - unix_micros(
        F.min("source_loaded_at")
    )
    audited = audit_windows(
        staged, floor(age_micros / _MINUTE_MICROS).alias("age_minutes"), limits=limits
    )
    in_prod = (
        _filter_to_staged_windows(published, staged)
        .select("job_run_id", lit(True).alias("in_prod"))
        .distinct()
    )
    state = (
        when(col("done").isNull(), "no_run")
        .when(~col("done"), "run_failed")
        .when(~col("passed"), "audit_failed")
        .otherwise("publishable")
    )
    return (
        audited.join(in_prod, "job_run_id", "left")
        .join(get_window_states(statistics), "job_run_id", "left")
        .select(
            "job_run_id", "row_count", "age_minutes", "in_prod", state.alias("state")
        )
        .fillna(False, "in_prod")
    )


def preview_changes(staged: DataFrame, published: DataFrame) -> DataFrame:
    """Diff each staged window against prod. Rows are compared as multisets, ignoring write timestamps."""
    compare_columns = ["job_run_id", *schemas.EVENT.names]
    counts = (
        staged.select(*compare_columns, lit(True).alias("is_staged"))
        .union(
            _filter_to_staged_windows(published, staged).select(
                *compare_columns, lit(False)
            )
        )
        .groupBy(*compare_columns)
        .agg(
            count_if("is_staged").alias("staged"),
            count_if(~col("is_staged")).alias("published"),
        )
    )
    unchanged = F.sum(least("staged", "published"))
    added = F.sum("staged") - unchanged
    removed = F.sum("published") - unchanged
    change_type = (
        when(F.sum("published") == 0, "new")
        .when(added + removed == 0, "same")
        .otherwise("changed")
    )
    return counts.groupBy("job_run_id").agg(
        unchanged.alias("unchanged"),
        added.alias("added"),
        removed.alias("removed"),
        change_type.alias("change"),
    )


def find_ids_published_in_other_windows(
    staged: DataFrame, published: DataFrame
) -> DataFrame:
    """Count each staged window's ids already published in another window, as harmless resends or payload conflicts.

    A row exists in another window if its min or max window differs from the current one. Prod can therefore be
    aggregated by payload and then by id, which avoids a many-to-many join on hot ids. Each payload or id has at most
    one entry per staged window.
    """
    window_id = col("job_run_id")
    window_bounds = F.min("first").alias("first"), F.max("last").alias("last")
    in_other_window = coalesce(
        (col("first") != window_id) | (col("last") != window_id), lit(False)
    )
    history = prune_by_id_ranges(published, staged).select(
        "id", "hashed_json", window_id.alias("first"), window_id.alias("last")
    )
    by_id = Window.partitionBy("id")
    ids = (
        history.unionByName(
            staged.select("id", "hashed_json", window_id), allowMissingColumns=True
        )
        .groupBy("id", "hashed_json")
        .agg(*window_bounds, collect_set(window_id).alias("windows"))
        .withColumn("job_run_id", explode_outer("windows"))
        .withColumn("resent", in_other_window)
        .groupBy("id", window_id)
        .agg(*window_bounds, bool_and("resent").alias("resent"))
        .withColumns(
            {"first": F.min("first").over(by_id), "last": F.max("last").over(by_id)}
        )
        .filter(window_id.isNotNull())
    )
    return ids.groupBy("job_run_id").agg(
        count("*").alias("distinct_ids"),
        count_if(in_other_window).alias("known_ids"),
        count_if("resent").alias("resent_ids"),
        (count_if(in_other_window) - count_if("resent")).alias("conflicting_ids"),
    )


def check_values(
    staged: DataFrame, event_types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Count unknown event types and invalid or non-UTC timestamps per window. Validation does not check these."""
    event_ts = col("event_ts")
    is_utc = right(event_ts, lit(6)).rlike(_UTC_OFFSET)
    ts_error = when(parse_iso_timestamp(event_ts).isNull(), "bad").when(
        ~is_utc, "zoned"
    )
    unknown_type = when(~col("event_type").isin(list(event_types)), col("event_type"))
    counts = staged.groupBy(
        "job_run_id", unknown_type.alias("unknown_type"), ts_error.alias("stamp_fault")
    ).count()
    return counts.groupBy("job_run_id").agg(
        F.sum("count").alias("row_count"),
        sum_where(col("unknown_type").isNotNull(), "count").alias("unknown_type_rows"),
        sum_where(col("stamp_fault") == "bad", "count").alias("bad_ts_rows"),
        sum_where(col("stamp_fault") == "zoned", "count").alias("non_utc_rows"),
        sum_where(coalesce("unknown_type", "stamp_fault").isNull(), "count").alias(
            "clean_rows"
        ),
        sort_array(collect_set("unknown_type")).alias("unknown_types"),
    )


def compute_event_type_drift(staged: DataFrame, published: DataFrame) -> DataFrame:
    """Compute the total variation distance between the event type distributions of each window and of all of prod.

    The distance is 1 minus the overlap of the two distributions. Only types present in the window contribute to the
    overlap, so no cross join of windows and types is needed. The overlap is summed with exact integer arithmetic.
    """
    published_counts = published.groupBy("event_type").agg(
        count("*").cast("decimal(18,0)").alias("published")
    )
    published_total = published.agg(count("*").cast("decimal(18,0)")).scalar()
    staged_counts = staged.groupBy("job_run_id", "event_type").agg(
        count("*").alias("rows")
    )
    window_totals = staged_counts.groupBy("job_run_id").agg(
        F.sum("rows").alias("row_count")
    )
    type_count = col("rows").cast("decimal(18,0)")
    row_count = col("row_count").cast("decimal(18,0)")
    overlaps = (
        attach(staged_counts, window_totals, ["job_run_id"])
        .join(published_counts, "event_type", "left")
        .withColumn("whole", row_count * published_total)
        .withColumn(
            "overlap",
            least(
                type_count * published_total, coalesce("published", lit(0)) * row_count
            ),
        )
    )
    denominator = F.max("whole")
    return overlaps.groupBy("job_run_id", "row_count").agg(
        try_divide(
            (denominator - F.sum("overlap")).cast("double"), denominator.cast("double")
        ).alias("distance"),
        sum_where(col("published").isNull(), "rows").alias("unseen_type_rows"),
    )


def profile_columns(
    staged: DataFrame, columns: Sequence[str] = ("event_type", "event_ts", "message")
) -> DataFrame:
    """Profile string columns per window: empty and distinct counts, length statistics and the most frequent value."""
    unpivoted = staged.unpivot("job_run_id", list(columns), "column_name", "value")
    frequencies = unpivoted.groupBy("job_run_id", "column_name", "value").agg(
        count("*").alias("rows")
    )
    frequency, length = col("rows"), col("length")
    most_frequent = F.min(struct((-frequency).alias("rank"), "value"))
    return (
        frequencies.withColumn("length", char_length("value"))
        .groupBy("job_run_id", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_where(length == 0, frequency).alias("empty_rows"),
            count("*").alias("distinct_values"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            (F.sum(frequency * length) / F.sum(frequency)).alias("mean_length"),
            most_frequent["value"].alias("top_value"),
            F.max(frequency).alias("top_rows"),
        )
    )

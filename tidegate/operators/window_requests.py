"""Parsing and validation of the window bounds that a scheduler passes as strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from tidegate.functions.instants import parse_iso_timestamp
from tidegate.functions.windows import job_run_id, timestamp_to_slot, slot_start


def parse_window_starts(requests: DataFrame) -> DataFrame:
    """Add ``start_utc``, its ``job_run_id``, and ``outcome``: ``ok``, ``naive`` (no time zone) or ``unreadable``."""
    start_str = col("window_start")
    start = col("start_utc")
    outcome = when(start.isNotNull(), "ok").otherwise(_timestamp_error(start_str))
    parsed_df = requests.withColumn("start_utc", parse_iso_timestamp(start_str))
    return parsed_df.withColumns({"outcome": outcome, "job_run_id": job_run_id(start)})


def validate_requests(requests: DataFrame) -> DataFrame:
    """Apply :func:`parse_window_starts` and add a ``rejection`` reason, null if the bounds match exactly one window."""
    start = col("start_utc")
    end = parse_iso_timestamp(col("window_end"))
    rejection_reason = (
        when(start.isNull(), concat("outcome", lit("_start")))
        .when(end.isNull(), concat(_timestamp_error(col("window_end")), lit("_end")))
        .when(start != slot_start(timestamp_to_slot(start)), "off_grid")
        .when(end != slot_start(timestamp_to_slot(start) + 1), "wrong_length")
    )
    return parse_window_starts(requests).withColumn("rejection", rejection_reason)


def _timestamp_error(timestamp_str: Column) -> Column:
    """Classify a timestamp parse failure as ``naive`` (no time zone) or ``unreadable``."""
    return when(
        parse_iso_timestamp(concat(timestamp_str, lit("Z"))).isNotNull(), "naive"
    ).otherwise("unreadable")

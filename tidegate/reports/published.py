"""Reports on the published table, as seen by downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tidegate.functions.instants import (
    HOUR_SECONDS,
    floor_timestamp,
    parse_iso_timestamp,
)
from tidegate.operators.groups import attach
from tidegate.operators.payloads import evaluate_once
from tidegate.session import checkpoint_rows


def count_hourly_events(published: DataFrame) -> DataFrame:
    """Count events per type and UTC event hour. Duplicate payloads count once; unparseable timestamps are excluded."""
    events = evaluate_once(
        published,
        event_hour=floor_timestamp(parse_iso_timestamp(col("event_ts")), HOUR_SECONDS),
    )
    counts = checkpoint_rows(
        events.filter(col("event_hour").isNotNull())
        .groupBy("event_hour", "event_type")
        .agg(
            count("*").alias("row_count"),
            count_distinct("hashed_json").alias("events"),
            count_distinct("id").alias("distinct_ids"),
        )
    )
    hourly_totals = counts.groupBy("event_hour").agg(
        F.sum("events").alias("hour_events")
    )
    share = col("events") / col("hour_events")
    return (
        attach(counts, hourly_totals, ["event_hour"])
        .withColumn("share", share)
        .drop("hour_events")
    )

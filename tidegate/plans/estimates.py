"""Approximate queries based on stored sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.plans.period import SEED
from tidegate.reports import estimates
from tidegate.sources.sandbox import Sandbox
from tidegate.sources.snapshot import read_snapshot

SAMPLE_FRACTION = 0.1


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch of each window's valid ids, then estimate distinct ids per window, day and month from them."""
    sketch_table = Sandbox(spark).table("id_sketches", estimates.ID_SKETCHES).ensure()
    sketch_table.overwrite(
        estimates.build_id_sketches(read_snapshot(spark, folder, "raw_events")),
        clustered=True,
    )
    return estimates.estimate_distinct_ids(sketch_table.read())


def approx_payload_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly payload size quantiles to reveal oversized or truncated payloads."""
    return estimates.estimate_payload_sizes(read_snapshot(spark, folder, "raw_events"))


def approx_heavy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter ids that appear in at least 1 in 500 rows, a sign of a stuck producer."""
    return estimates.estimate_frequent_ids(read_snapshot(spark, folder, "raw_events"))


def approx_seen_before(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Bloom filter of the published payloads and probe it with the staged payloads."""
    filter_table = (
        Sandbox(spark).table("payload_filters", estimates.PAYLOAD_FILTERS).ensure()
    )
    bloom_filter_df = estimates.build_payload_bloom_filter(
        read_snapshot(spark, folder, "prod_events"), "prod"
    )
    filter_table.overwrite(bloom_filter_df, clustered=True)
    return estimates.probe_payload_bloom_filter(
        read_snapshot(spark, folder, "stg_events"), filter_table.read(["prod"])
    )


def sampled_invalid_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily invalid row rate by validating a 10% random sample."""
    return estimates.estimate_invalid_rate(
        read_snapshot(spark, folder, "raw_events"), SAMPLE_FRACTION, SEED
    )

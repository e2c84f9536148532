"""Limits, contracts, clusters and forecasts learned from the tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.windows import Windows
from tidegate.models import (
    anomalies,
    contract_inference,
    failure_modes,
    latency,
    limits,
    volume,
)
from tidegate.sources.snapshot import read_snapshot, read_snapshots

LATENCY_TRAINING_END = datetime(2026, 10, 25, tzinfo=UTC)
FORECAST_START = datetime(2026, 10, 29, tzinfo=UTC)
FORECAST_END = FORECAST_START + timedelta(days=2)


def clipped_batch_size_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily batch size statistics after removing outliers with 3-sigma clipping."""
    return limits.clip_batch_sizes(read_snapshot(spark, folder, "raw_events"))


def learned_audit_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Check each staged window's metrics against the 5th to 95th percentile range of the published windows."""
    staged_df, published_df = read_snapshots(spark, folder, "stg_events", "prod_events")
    return limits.check_limits(staged_df, limits.learn_limits(published_df))


def infer_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a data contract from the raw payloads."""
    return contract_inference.infer_fields(read_snapshot(spark, folder, "raw_events"))


def batch_failure_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group batches into at most five clusters by their defect rates."""
    return failure_modes.cluster_batches(
        failure_modes.compute_defect_shares(read_snapshot(spark, folder, "raw_events"))
    )


def run_latency_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the latency of recent runs from their size, using a model trained on earlier runs."""
    return latency.predict_latencies(
        read_snapshot(spark, folder, "run_stats"), LATENCY_TRAINING_END
    )


def window_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast two days of window volumes from the preceding run history."""
    horizon = Windows.between(FORECAST_START, FORECAST_END)
    return volume.forecast_volumes(read_snapshot(spark, folder, "run_stats"), horizon)


def batch_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an anomaly score for each staged batch, using the published batches as the baseline."""
    return anomalies.score_batches(
        *read_snapshots(spark, folder, "stg_events", "prod_events")
    )

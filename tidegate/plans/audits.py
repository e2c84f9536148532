"""Dataset-level data quality audits for each window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.windows import Windows
from tidegate.operators.audit import audit_windows
from tidegate.plans.period import NOW, RAW_START
from tidegate.reports import runs, staged
from tidegate.sources.snapshot import read_snapshot, read_snapshots


def audit_staged_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pre-publish audit metrics and pass/fail result for each staged window."""
    return audit_windows(read_snapshot(spark, folder, "stg_events"))


def audit_ids_against_prod(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged ids already published in another window, split into resends and conflicts."""
    return staged.find_ids_published_in_other_windows(
        *read_snapshots(spark, folder, "stg_events", "prod_events")
    )


def audit_value_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged rows with an unknown event type or an invalid or non-UTC timestamp, per window."""
    return staged.check_values(read_snapshot(spark, folder, "stg_events"))


def audit_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each staged window's event type distribution from the published distribution."""
    return staged.compute_event_type_drift(
        *read_snapshots(spark, folder, "stg_events", "prod_events")
    )


def audit_volume_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Detect drops and spikes in each window's raw row count against a trailing two-hour baseline."""
    return runs.compute_volume_trend(
        read_snapshot(spark, folder, "raw_events"), Windows.between(RAW_START, NOW)
    )


def staged_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the string columns of each staged window."""
    return staged.profile_columns(read_snapshot(spark, folder, "stg_events"))

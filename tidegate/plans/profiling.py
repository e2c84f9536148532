"""Plans that profile the raw table's envelopes, batches, ids and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators.envelopes import deduplicate_retries, find_digest_mismatches
from tidegate.reports import batches, ids, payloads
from tidegate.sources.snapshot import read_snapshot

PREVIEW_ROWS = 10


def raw_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return ten arbitrary envelopes, unmodified."""
    return read_snapshot(spark, folder, "raw_events").limit(PREVIEW_ROWS)


def retry_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate envelopes created by insert retries."""
    return deduplicate_retries(read_snapshot(spark, folder, "raw_events"))


def digest_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find envelopes whose hash does not match their payload."""
    return find_digest_mismatches(read_snapshot(spark, folder, "raw_events"))


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one summary row per producer run, numbered chronologically."""
    return batches.summarize_batches(read_snapshot(spark, folder, "raw_events"))


def defect_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count known data quality defects per batch."""
    return batches.count_defects(read_snapshot(spark, folder, "raw_events"))


def batch_stamp_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count on-time, late, future and unparseable event timestamps per batch."""
    return batches.check_event_timestamps(read_snapshot(spark, folder, "raw_events"))


def duplicate_id_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate ids and classify them by cause."""
    return ids.find_duplicate_ids(read_snapshot(spark, folder, "raw_events"))


def dedup_events_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate events by id, keeping the first valid record loaded."""
    return ids.first_arrivals(read_snapshot(spark, folder, "raw_events"))


def id_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in the id sequence, which indicate missing rows or runs."""
    return ids.find_sequence_gaps(read_snapshot(spark, folder, "raw_events"))


def id_reuse_across_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find batches that reused ids from earlier batches, which indicates lost or stale id state."""
    return ids.reused_ids(read_snapshot(spark, folder, "raw_events"))


def id_collision_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group batches connected by shared ids, whose collisions must be resolved together."""
    return ids.find_collision_groups(read_snapshot(spark, folder, "raw_events"))


def validation_error_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per validation error for each payload."""
    return payloads.explode_validation_errors(
        read_snapshot(spark, folder, "raw_events")
    )


def unexpected_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the extra keys that staging drops from valid records, per window."""
    return payloads.summarize_extra_keys_by_window(
        read_snapshot(spark, folder, "raw_events")
    )


def schema_drift_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Report when each combination of key and value type was first and last seen."""
    return payloads.build_key_timeline(read_snapshot(spark, folder, "raw_events"))


def record_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count payloads per distinct key set."""
    return payloads.count_key_sets(read_snapshot(spark, folder, "raw_events"))


def contract_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that each declared contract would accept and reject, per day."""
    contracts = payloads.parse_contracts(
        read_snapshot(spark, folder, "contract_fields")
    )
    return payloads.dry_run_contracts(
        read_snapshot(spark, folder, "raw_events"), contracts
    )

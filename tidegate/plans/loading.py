"""Producer-side plans: batch loading, id assignment, sampling and defect injection."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    octet_length,
)

from tidegate.jobs.load import Loader, validate_defect_counts
from tidegate.operators.defects import serialize_with_defects, with_defect_flags
from tidegate.operators.numbering import number_rows
from tidegate.operators.payloads import with_field
from tidegate.operators.sampling import sample_exactly
from tidegate.plans.period import HIGH_WATER_MARK, NOW, SEED
from tidegate.schemas import ENVELOPE
from tidegate.sources import layouts
from tidegate.sources.raw import append_envelopes
from tidegate.sources.sandbox import Sandbox
from tidegate.sources.snapshot import read_snapshot, read_snapshots
from tidegate.sources.tables import AppendOnlyTable

logger = logging.getLogger(__name__)

SECOND_APPEND_START = datetime(2026, 10, 31, 12, tzinfo=UTC)
SAMPLE_SIZE = 5
DEFECTS_PER_THOUSAND = {
    "null_message": 50,
    "duplicate_id": 10,
    "extra_user_id": 37,
    "missing_event_ts": 23,
    "rename_event_type": 29,
}


def load_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load the requested pending records into a new raw table, and return its envelopes with their ids."""
    loader = Loader(spark, Sandbox(spark).name("raw_events"))
    loader.load(*read_snapshots(spark, folder, "load_requests", "pending_records"))
    return with_field(loader.table.read(), "id").select("id", *ENVELOPE.names)


def load_batches_with_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Load each batch with its requested defects, and count the defects in the resulting table."""
    requests, records = read_snapshots(
        spark, folder, "load_requests", "pending_records"
    )
    loader = Loader(spark, Sandbox(spark).name("raw_events"))
    loader.load_with_defects(requests, records, SEED)

    loaded_df = with_defect_flags(loader.table.read())
    batch_stats = loaded_df.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        F.min("id").alias("first_id"),
        count_distinct("id").alias("distinct_ids"),
        count_if("null_message").alias("null_message_rows"),
        count_if("extra_user_id").alias("extra_user_id_rows"),
        count_if("missing_event_ts").alias("missing_event_ts_rows"),
        count_if("renamed_event_type").alias("renamed_rows"),
    )
    validation_results = validate_defect_counts(requests).select("batch_id", "accepted")
    fill_cols = [name for name in batch_stats.columns if name != "first_id"]
    return validation_results.join(batch_stats, "batch_id", "left").fillna(0, fill_cols)


def raw_append_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Append the envelopes to a new month-partitioned raw table in two writes, and summarize each month."""
    envelopes = read_snapshot(spark, folder, "raw_events")
    table = AppendOnlyTable(spark, Sandbox(spark).name("raw_events"), layouts.RAW)
    in_first_append = col("loaded_at") < lit(SECOND_APPEND_START)
    for increment_df in map(envelopes.where, (in_first_append, ~in_first_append)):
        rows_written = append_envelopes(
            table,
            increment_df,
            clustered=layouts.is_clustered(increment_df, layouts.RAW.group),
        )
        logger.info("appended %d rows to %s", rows_written, table.name)
    by_month = table.read().groupBy("ym")
    return by_month.agg(
        count("*").alias("row_count"),
        count_distinct("batch_id").alias("batches"),
        F.sum(octet_length("data")).alias("data_bytes"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def assign_contiguous_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign new contiguous ids to all staged rows in arrival order, continuing from the high-water mark."""
    sort_cols = ["source_loaded_at", "batch_id", "id", "hashed_json"]
    numbered = number_rows(
        read_snapshot(spark, folder, "stg_events").select(*sort_cols),
        sort_cols,
        "new_id",
        HIGH_WATER_MARK,
    )
    logger.info("the new high-water mark is %d", numbered.last)
    return numbered.rows.select("new_id", *sort_cols)


def exact_k_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample five random pending records per batch, or all records if the batch has fewer."""
    records = read_snapshot(spark, folder, "pending_records").select(
        "record_no", "batch_id"
    )
    sampled_df = sample_exactly(records, "batch_id", "record_no", SAMPLE_SIZE, SEED)
    return sampled_df.withColumnRenamed("population", "batch_rows")


def inject_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize all pending records as one run of JSON events, injecting each defect into an exact fraction of rows."""
    records = read_snapshot(spark, folder, "pending_records")
    events = records.withColumns(
        {"id": col("record_no"), "event_ts": lit(NOW.isoformat())}
    )
    defect_counts = {
        defect: expr(f"count(*) * {rate} div 1000")
        for defect, rate in DEFECTS_PER_THOUSAND.items()
    }
    return serialize_with_defects(events, defect_counts, SEED).select(
        "record_no", "batch_id", "data"
    )

"""Readers for snapshots: read-only directories with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate import schemas
from tidegate.sources.files import ParquetSource
from tidegate.sources.raw import RAW_TABLE

SNAPSHOT_SCHEMAS = {
    "raw_events": schemas.ENVELOPE,
    "stg_events": schemas.STAGED_EVENT,
    "prod_events": schemas.STAGED_EVENT,
    "quarantine_events": schemas.QUARANTINED_EVENT,
    "run_stats": schemas.RUN_STATISTICS,
    "load_requests": schemas.LOAD_REQUEST,
    "pending_records": schemas.PENDING_RECORD,
    "window_requests": schemas.WINDOW_REQUEST,
    "contract_fields": schemas.CONTRACT_FIELD,
}


def snapshot_source(
    spark: SparkSession, snapshot_dir: str, table: str
) -> ParquetSource:
    """Return the source for a snapshot table. ``raw_events`` substitutes for the raw table and uses its name."""
    name = RAW_TABLE if table == "raw_events" else table
    return ParquetSource(
        spark,
        name,
        f"{str(snapshot_dir).rstrip('/')}/{table}.parquet",
        SNAPSHOT_SCHEMAS[table],
    )


def read_snapshot(spark: SparkSession, snapshot_dir: str, table: str) -> DataFrame:
    """Read one table from the snapshot in ``snapshot_dir``."""
    return snapshot_source(spark, snapshot_dir, table).read()


def read_snapshots(
    spark: SparkSession, snapshot_dir: str, *tables: str
) -> list[DataFrame]:
    """Read multiple tables from the snapshot in ``snapshot_dir``, in the order given."""
    return [read_snapshot(spark, snapshot_dir, table) for table in tables]

"""Isolated tables for running a job end to end without affecting production tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tidegate.functions.literals import sql_text
from tidegate.session import run_concurrently, shared_folder
from tidegate.sources.files import ParquetSource
from tidegate.sources.layouts import Layout, is_clustered
from tidegate.sources.pieces import SegmentedTable
from tidegate.sources.snapshot import read_snapshot
from tidegate.sources.tables import ReplaceableTable
from tidegate.sources.warehouse import DEFAULT_TABLES, Warehouse

_SNAPSHOT_TABLES = {
    "staging": "stg_events",
    "quarantine": "quarantine_events",
    "statistics": "run_stats",
    "prod": "prod_events",
}


class Sandbox:
    """A new, empty database in the cluster's shared directory."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.database = f"sandbox_{uuid4().hex}"
        self._folder = f"{shared_folder(spark)}/{self.database}"
        spark.sql(f"CREATE DATABASE {self.database} LOCATION {sql_text(self._folder)}")

    def name(self, table_name: str) -> str:
        """``database.table`` for a table of this sandbox."""
        return f"{self.database}.{table_name}"

    def table(self, table_name: str, layout: Layout) -> ReplaceableTable:
        """Return a handle to a sandbox table. The table is created by the job that writes to it."""
        return (SegmentedTable if layout.per_micro_batch else ReplaceableTable)(
            self.spark, self.name(table_name), layout
        )

    def warehouse(self, **seed_data: DataFrame) -> Warehouse:
        """Return the target tables, seeding those named in ``seed_data``. The others are not created yet."""
        warehouse = Warehouse.named(
            self.spark, **{role: self.name(role) for role in DEFAULT_TABLES}
        )

        def seed_table(role: str, df: DataFrame) -> None:
            table = getattr(warehouse, role).ensure()
            table.append(df, clustered=is_clustered(df, table.layout.group))

        run_concurrently(
            self.spark,
            [partial(seed_table, role, df) for role, df in seed_data.items()],
        )
        return warehouse

    def restore(self, snapshot_dir: str, *roles: str) -> Warehouse:
        """Return the target tables, seeding those named in ``roles`` from the snapshot in ``snapshot_dir``."""
        return self.warehouse(
            **{
                role: read_snapshot(self.spark, snapshot_dir, _SNAPSHOT_TABLES[role])
                for role in roles
            }
        )

    def arrivals(self, df: DataFrame, batch_count: int) -> Iterator[ParquetSource]:
        """Land ``df`` unchanged in ``batch_count`` batches that span all windows, yielding the source after each."""
        source = ParquetSource(
            self.spark, self.name("landing"), f"{self._folder}/landing", df.schema
        )
        for batch in range(batch_count):
            df.filter(
                pmod(xxhash64(*df.columns), lit(batch_count)) == batch
            ).write.parquet(source.path, "append")
            yield source

    @property
    def progress_folder(self) -> str:
        """The checkpoint location for a stream that writes to this sandbox."""
        return f"{self._folder}/stream-progress"

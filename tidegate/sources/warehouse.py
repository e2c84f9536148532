"""The four tables shared by the staging and publishing jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidegate import schemas
from tidegate.functions.literals import is_in
from tidegate.sources import layouts
from tidegate.sources.tables import AppendOnlyTable, ReplaceableTable
from tidegate.sources.versions import VersionedTable, VersionStore

DEFAULT_TABLES = {
    "staging": "raw.stg_events",
    "quarantine": "quarantine.raw_events",
    "statistics": "statistics.stg_events",
    "prod": "prod.events",
}


@dataclass(frozen=True)
class Warehouse:
    """References to the target tables. Each job creates the tables it needs."""

    staging: VersionedTable
    quarantine: ReplaceableTable
    statistics: AppendOnlyTable
    prod: VersionedTable

    @classmethod
    def named(cls, spark: SparkSession, **table_names: str) -> Warehouse:
        """The tables under their default names, except where a ``database.table`` is given.

        The files of staging and prod belong to a further table, named like staging with the ending ``_versions``.
        """
        if unknown_tables := set(table_names) - set(DEFAULT_TABLES):
            raise ValueError(f"unknown tables: {sorted(unknown_tables)}")
        table_names = DEFAULT_TABLES | table_names
        store = VersionStore(
            spark, f"{table_names['staging']}_versions", layouts.EVENTS
        )
        return cls(
            staging=VersionedTable(spark, table_names["staging"], store),
            quarantine=ReplaceableTable(
                spark, table_names["quarantine"], layouts.QUARANTINE
            ),
            statistics=AppendOnlyTable(
                spark, table_names["statistics"], layouts.STATISTICS
            ),
            prod=VersionedTable(spark, table_names["prod"], store),
        )

    def latest_versions(self, window_ids: Collection[str]) -> dict[str, str]:
        """Return each window's staged version, falling back to its published version."""
        # Read staging first: a version being published is added to prod before it is dropped from staging.
        staged_versions = self.staging.ensure().versions(window_ids)
        return self.prod.ensure().versions(window_ids) | staged_versions

    def attempts_on(self, window_ids: Collection[str]) -> DataFrame:
        """Return the statistics rows for the given windows. Partition pruning avoids listing other months."""
        months = {window_id[1:7] for window_id in window_ids}
        attempts_df = (
            self.statistics.ensure()
            .read(months)
            .filter(is_in("job_run_id", window_ids))
        )
        return attempts_df.select(*schemas.RUN_STATISTICS.names)

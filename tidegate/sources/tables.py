"""Partitioned Parquet tables in the session's catalog.

Rows are appended, overwritten and dropped through Spark's built-in writers and DDL.
"""

from __future__ import annotations

import json
import re
import secrets
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import Protocol, Self
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count

from tidegate.functions.literals import is_in, sql_text
from tidegate.session import apply_performance_defaults
from tidegate.sources.files import DEFAULT_BYTES_PER_TRIGGER, ParquetSource
from tidegate.sources.layouts import Layout
from tidegate.storage import StoragePath

# Up to this many partitions are looked up individually; beyond that, listing the whole table is cheaper.
_MAX_SINGLE_LOOKUPS = 8


class MissingDatabaseError(LookupError):
    """Raised when a table's database does not exist. Jobs create tables but never databases."""


class UnsuitableTableError(RuntimeError):
    """Raised when an existing table's definition makes writing to it unsafe."""


class Source(Protocol):
    """A readable data source whose name is recorded in job statistics."""

    name: str

    def read(self) -> DataFrame:
        """Return all current rows."""


def partition_values(df: DataFrame, partition_column: str = "job_run_id") -> set[str]:
    """Collect the distinct partition values in ``df``: one per window, month or bucket, regardless of row count."""
    return {value for (value,) in df.select(partition_column).distinct().collect()}


class Table:
    """A table named ``database.table``."""

    def __init__(self, spark: SparkSession, name: str, layout: Layout) -> None:
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(f"a table is named as database.table, not {name!r}")
        self.spark = apply_performance_defaults(spark)
        self.name = name
        self.layout = layout
        self.database, table_name = name.split(".")
        self._sql_name = f"`{self.database}`.`{table_name}`"

    def ensure(self, external: bool = False) -> Self:
        """Create the table if it does not exist. An ``external`` table keeps the files of dropped partitions."""
        if not self.spark.catalog.databaseExists(self.database):
            raise MissingDatabaseError(
                f"database {self.database!r} does not exist; it is needed for {self.name}"
            )
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in self.layout.stored_schema
        )
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self._sql_name} ({columns}) USING parquet"
            f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(self.layout.partition_columns)})"
        )
        if external:
            database_location = unquote(
                self.spark.catalog.getDatabase(self.database).locationUri
            ).rstrip("/")
            statement += " LOCATION " + sql_text(
                f"{database_location}/{self.name.partition('.')[2]}"
            )
        try:
            self.spark.sql(statement)
        except AnalysisException:
            # A concurrent run may have created the table between Spark's existence check and its create call.
            if not self.spark.catalog.tableExists(self._sql_name):
                raise
        return self

    def verify(self) -> Self:
        """Validate column names and partitioning against the layout, since positional inserts would miss a mismatch."""
        actual = [
            column["name"] for column in self._description["columns"]
        ], self._description.get("partition_columns")
        expected = self.layout.stored_schema.names, self.layout.partition_columns
        if actual != expected:
            raise UnsuitableTableError(
                f"{self.name} has columns and partitioning {actual}, expected {expected}"
            )
        return self

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all), refreshing the table to include writes from other sessions."""
        self.spark.catalog.refreshTable(self._sql_name)
        df = self.spark.table(self._sql_name)
        if partitions is not None:
            df = df.filter(is_in(self.layout.partition, partitions))
        return df.select(*self.layout.columns)

    def partitions(self) -> set[str]:
        """Return the existing top-level partition values, using only catalog metadata."""
        return {values[0] for values in self.directories()}

    def directories(
        self, partitions: Iterable[str] | None = None
    ) -> list[tuple[str, ...]]:
        """Return a tuple of partition column values for each directory in the given partitions (default: all)."""
        requested = None if partitions is None else set(partitions)
        use_single_lookups = (
            requested is not None and len(requested) <= _MAX_SINGLE_LOOKUPS
        )
        clauses = (
            [self._partition_clause([name]) for name in requested]
            if use_single_lookups
            else [""]
        )
        listings = (
            self.spark.sql(f"SHOW PARTITIONS {self._sql_name} {clause}").collect()
            for clause in clauses
        )
        paths = (path.split("/") for listing in listings for (path,) in listing)
        existing = (
            tuple(unquote(level.partition("=")[2]) for level in path) for path in paths
        )
        return [
            values for values in existing if requested is None or values[0] in requested
        ]

    def add_directories(self, locations: Mapping[Sequence[str], str | None]) -> None:
        """Register missing partition directories in the catalog, each at its given location or the default one."""
        clauses = [
            self._partition_clause(values)
            + (f" LOCATION {sql_text(location)}" if location else "")
            for values, location in locations.items()
        ]
        if clauses:
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def drop_directories(self, directories: Iterable[Sequence[str]]) -> None:
        """Drop directories identified by all their partition values, ignoring any that do not exist."""
        if clauses := [self._partition_clause(values) for values in directories]:
            self._alter(f"DROP IF EXISTS {', '.join(clauses)}")

    def recover_partitions(self) -> Self:
        """Register partition directories that were written to storage but are missing from the catalog."""
        self._alter("RECOVER PARTITIONS")
        return self

    @property
    def location(self) -> str:
        """The table's root directory."""
        return self._description["location"]

    @cached_property
    def _description(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self._sql_name} AS JSON").collect()[0][
                0
            ]
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._sql_name} {clause}")

    def _partition_clause(self, values: Sequence[str]) -> str:
        pairs = (
            f"{column} = {sql_text(value)}"
            for column, value in zip(self.layout.partition_columns, values)
        )
        return f"PARTITION ({', '.join(pairs)})"

    def _arranged(self, rows: DataFrame, clustered: bool) -> DataFrame:
        return self.verify().layout.arrange(rows, clustered)


class ReplaceableTable(Table):
    """A table that overwrites and drops whole partitions. Concurrent runs on different partitions are safe."""

    def overwrite(
        self, rows: DataFrame, emptied: Iterable[str] = (), clustered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``rows`` and drop those listed in ``emptied``.

        Dynamic overwrite only replaces partitions that receive rows. The caller must list those that receive none,
        or their stale rows would survive a replay. New files are committed only after all have been written, so
        ``rows`` may be read from this same table.
        """
        options = {
            key.lower(): value
            for key, value in self._description.get("storage_properties", {}).items()
        }
        if options.get("partitionoverwritemode", "").lower() != "dynamic":
            raise UnsuitableTableError(
                f"{self.name} needs OPTIONS (partitionOverwriteMode 'dynamic'); without it a write clears the table"
            )
        self._arranged(rows, clustered).write.insertInto(self._sql_name, overwrite=True)
        self.drop_partitions(emptied)

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append rows without changing existing data. Concurrent appends to the same table are not supported."""
        self._arranged(rows, clustered).write.insertInto(self._sql_name)

    def drop_partitions(self, partitions: Iterable[str]) -> None:
        """Drop the given partitions, ignoring any that do not exist."""
        self.drop_directories(self.directories(partitions))


class AppendOnlyTable(Table):
    """An append-only table that supports concurrent writers."""

    def append(
        self, rows: DataFrame, rows_per_file: int | None = None, clustered: bool = False
    ) -> int:
        """Append rows and return the row count observed during the write.

        By default, appends share a temporary directory, which the first to finish deletes while others still use it.
        Here each append uses and cleans up its own attempt directory, leaving the shared parent in place.
        """
        partition_column = self.layout.partition
        observation = Observation()
        attempt_id = secrets.randbits(31)
        options = {
            "maxRecordsPerFile": rows_per_file or 0,
            "mapreduce.job.application.attempt.id": attempt_id,
            "mapreduce.fileoutputcommitter.cleanup.skipped": True,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
        }
        observed_df = self._arranged(rows, clustered).observe(
            observation,
            count("*").alias("rows"),
            collect_set(partition_column).alias("partitions"),
        )
        try:
            observed_df.write.options(**options).parquet(
                self.location, mode="append", partitionBy=partition_column
            )
        finally:
            StoragePath(self.spark, f"{self.location}/_temporary/{attempt_id}").remove()
        metrics = observation.get
        self.add_partitions(metrics["partitions"])
        return metrics["rows"]

    def add_partitions(self, partitions: Iterable[str]) -> None:
        """Create the given partitions if they do not exist.

        Concurrent runs must call this before appending. If two commits both find a partition directory missing, each
        renames its own directory to that path, and the second ends up nested in the first, invisible to readers.
        """
        self.add_directories({(value,): None for value in partitions})

    def stream(self, bytes_per_trigger: int = DEFAULT_BYTES_PER_TRIGGER) -> DataFrame:
        """Return a streaming DataFrame of the existing rows, followed by any appended later."""
        return ParquetSource(
            self.spark, self.name, self.location, self.layout.schema
        ).stream(bytes_per_trigger)

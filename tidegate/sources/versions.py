"""Versioned tables backed by immutable files, so a window can move between tables without copying data.

Each write creates a new version in a version store. Staging and prod are external tables with one partition per
window, which identifies a version and points to its directory. Dropping such a partition deletes no files and cannot
affect a newer version, since version names differ. The store owns the files until their version is retired.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import UTC, datetime
from typing import Self
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tidegate.functions.literals import is_in, sql_text
from tidegate.session import checkpoint_rows
from tidegate.sources.layouts import VERSION, Layout
from tidegate.sources.tables import (
    ReplaceableTable,
    Table,
    UnsuitableTableError,
    partition_values,
)
from tidegate.storage import StoragePath, partition_folder

# Maps window IDs to version names.
Versions = Mapping[str, str]


def version_name(started_at: datetime, origin: str = "") -> str:
    """Build a version name that sorts by write start time."""
    return f"{started_at.astimezone(UTC):%Y%m%dT%H%M%S%f}-{origin}"


def parse_version_origin(version: str) -> str:
    """Return the origin (writer ID) of a version, as passed to :meth:`VersionStore.draft`."""
    return version.partition("-")[2]


class VersionStore(Table):
    """The managed table that holds all versions of all windows."""

    def __init__(self, spark: SparkSession, name: str, layout: Layout) -> None:
        super().__init__(spark, name, layout.versioned())

    def draft(self, origin: str | None = None) -> DraftVersion:
        """Create a draft version to write and commit inside a ``with`` block."""
        return DraftVersion(
            self.verify(),
            version_name(datetime.now(UTC), origin or secrets.token_hex(4)),
        )

    def read_versions(self, versions: Versions) -> DataFrame:
        """Read the given versions as a snapshot, unaffected by concurrent staging or publishing."""
        df = self.read(versions).withColumn(
            "_both", concat_ws("/", self.layout.partition, VERSION)
        )
        return df.filter(is_in("_both", map("/".join, versions.items()))).select(
            *self.layout.schema.names
        )

    def folder(self, window: str, version: str) -> str:
        """Return the directory that holds the given version of a window."""
        return f"{self.location}/{version}/{partition_folder(self.spark, self.layout.partition, window)}"


class DraftVersion:
    """A version visible only to its writer. Uncommitted data is deleted when the ``with`` block exits."""

    def __init__(self, store: VersionStore, version: str) -> None:
        self._store = store
        self._version = version
        self._folder = StoragePath(store.spark, f"{store.location}/{version}")
        self._schema = store.layout.schema
        self._written: dict[str, str] = {}
        self._committed: set[str] = set()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._committed:
            self._folder.remove()
        for window in self.windows - self._committed:
            (self._folder / self._written[window]).remove()

    @property
    def windows(self) -> set[str]:
        """The partition values written to this draft."""
        return set(self._written)

    def write(self, rows: DataFrame, clustered: bool = False) -> None:
        """Write ``rows`` to the draft. Columns outside the layout are not visible to table readers."""
        layout = self._store.layout
        writer = (
            layout.grouped(rows, clustered)
            .sortWithinPartitions(layout.partition, *layout.order)
            .write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.parquet(str(self._folder), partitionBy=layout.partition)
        self._schema = rows.schema
        self._written = {
            unquote(name.partition("=")[2]): name
            for name in self._folder.names()
            if "=" in name
        }

    def read(self) -> DataFrame:
        """Read back the written rows, including any columns outside the layout."""
        return self._store.spark.read.schema(self._schema).parquet(str(self._folder))

    def commit(self, windows: Iterable[str]) -> Versions:
        """Register the given windows of this draft in the store and return their versions."""
        versions = dict.fromkeys(windows, self._version)
        self._committed |= set(versions)
        self._store.add_directories(
            {spec: self._store.folder(*spec) for spec in versions.items()}
        )
        return versions


class VersionedTable(ReplaceableTable):
    """A table that exposes one version per window."""

    def __init__(self, spark: SparkSession, name: str, store: VersionStore) -> None:
        super().__init__(spark, name, store.layout)
        self.store = store

    def ensure(self) -> Self:
        """Create the table and its version store if they do not exist."""
        super().ensure(external=True)
        self.store.ensure()
        return self

    def verify(self) -> Self:
        """Validate the layout and reject managed tables, where dropping a partition would also delete its files."""
        if self._description.get("type") != "EXTERNAL":
            raise UnsuitableTableError(
                f"{self.name} must be an external table, since it shares its files"
            )
        return super().verify()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given windows (default: all)."""
        return super().read(partitions).drop(VERSION)

    def versions(self, windows: Iterable[str] | None = None) -> dict[str, str]:
        """Return the current version of each given window (default: all), omitting windows not in the table."""
        return dict(sorted(self.directories(windows)))

    def point_at(self, versions: Versions, atomic: bool = False) -> None:
        """Point each window at the given version. This is a metadata-only operation.

        By default, partitions are dropped and added in bulk, so the windows are briefly missing. With ``atomic``,
        each window is swapped individually in one step, so readers see either its old rows or its new ones.
        """
        locations = {spec: self.store.folder(*spec) for spec in versions.items()}
        previous_specs = self.verify().directories(versions)
        for window, version in previous_specs if atomic else ():
            self._switch(
                (window, version),
                (window, versions[window]),
                locations[window, versions[window]],
            )
        self.drop_directories(set(previous_specs) - set(locations))
        self.add_directories(locations)

    def drop_versions(self, versions: Versions) -> None:
        """Drop each window only if it still points to the given version."""
        self.verify().drop_directories(versions.items())

    def overwrite(
        self,
        rows: DataFrame,
        emptied: Iterable[str] = (),
        clustered: bool = False,
        origin: str | None = None,
    ) -> None:
        """Overwrite the windows present in ``rows`` with a new version and drop those listed in ``emptied``."""
        with self.verify().store.draft(origin) as draft:
            draft.write(rows.to(self.layout.schema), clustered)
            self.point_at(draft.commit(draft.windows), atomic=True)
        self.drop_partitions(emptied)

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append rows by writing a new version of each affected window that includes its existing rows."""
        rows = rows.to(self.layout.schema)
        if self.partitions():
            rows = checkpoint_rows(rows)
            rows = rows.union(
                self.store.read_versions(
                    self.versions(partition_values(rows, self.layout.partition))
                )
            )
        self.overwrite(rows, clustered=clustered)

    def _switch(
        self, old_spec: tuple[str, str], new_spec: tuple[str, str], location: str
    ) -> None:
        # If a concurrent promotion drops the partition, the caller adds the new one afterwards.
        with suppress(AnalysisException):
            if old_spec != new_spec:
                self._alter(
                    f"{self._partition_clause(old_spec)} RENAME TO {self._partition_clause(new_spec)}"
                )
        try:
            self._alter(
                f"{self._partition_clause(new_spec)} SET LOCATION {sql_text(location)}"
            )
        except AnalysisException:
            if new_spec in self.directories(new_spec[:1]):
                raise

"""Path utilities for any file system that Spark can access."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def partition_folder(spark: SparkSession, column: str, value: str) -> str:
    """Return the ``column=value`` partition directory name, using Spark's path escaping."""
    if not re.fullmatch(r"[\w-]+", value, re.ASCII):
        value = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(
            value
        )
    return f"{column}={value}"


class StoragePath:
    """A file or directory accessed through the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._location}/{name}")

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self._store.exists(self._path):
            return []
        return [
            entry.getPath().getName() for entry in self._store.listStatus(self._path)
        ]

    def write(self, content: bytes) -> None:
        """Create the file with the given content."""
        stream = self._store.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete the path recursively. Intended for temporary directories created by this run."""
        self._store.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the path when the application exits. Intended for temporary directories created by this run."""
        self._store.deleteOnExit(self._path)

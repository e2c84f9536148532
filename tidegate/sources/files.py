"""Batch and streaming reads of Parquet files."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegate.session import apply_performance_defaults

DEFAULT_BYTES_PER_TRIGGER = 1 << 40


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or directory, read with an explicit schema."""

    spark: SparkSession
    name: str
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read all rows as a batch DataFrame."""
        return (
            apply_performance_defaults(self.spark)
            .read.schema(self.schema)
            .parquet(self.path)
        )

    def stream(self, bytes_per_trigger: int = DEFAULT_BYTES_PER_TRIGGER) -> DataFrame:
        """Stream existing and newly arriving files, splitting a backlog into micro-batches by ``bytes_per_trigger``."""
        # A file stream requires a directory or a glob. This glob matches only the path, whether file or directory.
        path_glob = re.sub(r"([^/]+)/*$", r"{\1}", self.path)
        reader = (
            apply_performance_defaults(self.spark)
            .readStream.schema(self.schema)
            .option("maxBytesPerTrigger", bytes_per_trigger)
        )
        return reader.option("recursiveFileLookup", True).parquet(path_glob)

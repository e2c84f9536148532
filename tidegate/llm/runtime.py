"""Session setup and temporary tables for operators that run NumPy inside their tasks."""

from __future__ import annotations

import math
import secrets
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidegate.session import (
    set_defaults,
    shared_folder,
    ship_library,
    apply_performance_defaults,
)
from tidegate.storage import StoragePath

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Keep batches small: a Python worker uses several times the batch size in memory, outside the executor heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FAST_ZSTD = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def prepare(spark: SparkSession) -> SparkSession:
    """Configure the session to run this package's Python tasks."""
    return ship_library(
        set_defaults(apply_performance_defaults(spark), _SMALL_BATCH_CONF)
    )


def compute_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the task count that splits ``total_size`` into at most ``max_per_task`` each and uses every core."""
    return max(
        math.ceil(total_size / max_per_task), spark.sparkContext.defaultParallelism
    )


def releasing_memory(task: BatchTask) -> BatchTask:
    """Wrap a ``mapInArrow`` task to release unused memory on completion, as an idle Python worker would retain it."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, with underscores appended as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


class ScratchDirectory:
    """A temporary directory for intermediate tables, under the shared folder.

    It is deleted on leaving the ``with`` block when used as a context manager, and on application exit otherwise.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = (
            StoragePath(spark, shared_folder(spark)) / f"scratch-{secrets.token_hex(8)}"
        )

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back. This allows column pruning and survives executor loss."""
        path = f"{self._folder}/{secrets.token_hex(8)}"
        with _shuffle_cleanup(self._spark):
            df.write.options(**_FAST_ZSTD).parquet(path)
        self._folder.remove_at_exit()
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete a job's shuffle files as soon as it ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)

"""Spark session configuration, the cluster's shared directory, and the helpers that depend on them."""

from __future__ import annotations

import io
import tempfile
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidegate.storage import StoragePath

T = TypeVar("T")

_PERFORMANCE_DEFAULTS = {
    # The default, INT96, has no min/max statistics, so a window scan could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so per-operator codegen is faster above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A small write to hundreds of windows is bound by its file count and should not be coalesced into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Let AQE coalesce the partitions of a small cached increment, so it writes fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_MIN_LISTING_TASKS = 8
_LIBRARY_ARCHIVE = "tidegate-library.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()

# Applied only to sessions created by this module.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across passes and streams. No job adds classes that need an isolated class loader.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tidegate").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    return apply_performance_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_performance_defaults(spark: SparkSession) -> SparkSession:
    """Apply the performance defaults without overriding deployment settings. They do not affect results."""
    # By default Spark launches one listing task per partition, and the task overhead outweighs the listing itself.
    listing_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    listing_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks)
    }
    return set_defaults(spark, _PERFORMANCE_DEFAULTS | listing_config)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tidegate-"))
    return sc.getCheckpointDir()


def ship_library(spark: SparkSession) -> SparkSession:
    """Distribute this library to the executors so Python workers can import it even if it is not installed."""
    sc = spark.sparkContext
    with _SHIP_LIBRARY_LOCK:
        if not any(name.endswith(_LIBRARY_ARCHIVE) for name in sc.listFiles):
            archive_path = StoragePath(spark, shared_folder(spark)) / _LIBRARY_ARCHIVE
            archive_path.write(_zipped_library())
            sc.addPyFile(str(archive_path))
    return spark


def _zipped_library() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block. Lineage is preserved, so lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first error, if any."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

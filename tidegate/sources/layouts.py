"""Partitioning, clustering and sort order for each table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tidegate import schemas
from tidegate.functions.instants import HOUR_SECONDS, floor_timestamp, year_month

MICRO_BATCH = "micro_batch"
VERSION = "version"

# An id block holds a few gigabytes of events; bucket numbers wrap around after half a trillion ids.
_ID_BLOCK_BITS = 26
_ID_BUCKETS = 8192
# Within a bucket, each range of 2**_ID_RUN_BITS consecutive ids is merged by one task.
_ID_RUN_BITS = 16
# A shuffle-free write may produce this many small files per group; the remaining files must average this many rows.
_SMALL_FILES_PER_GROUP = 2
_MIN_ROWS_PER_FILE = 25_000


def is_clustered(scan: DataFrame, cluster_key: Column | str) -> bool:
    """Check whether a file scan is clustered well enough to be written by ``cluster_key`` without a shuffle.

    Without a shuffle, each task writes one file per key value it reads. That is acceptable if the source is roughly
    sorted by the key, and it spreads a hot key across all tasks that read it. A scan with too few tasks to use the
    available cores is shuffled anyway. The check reads only the source column of ``cluster_key``.
    """
    task_groups = scan.select(
        spark_partition_id().alias("task"), xxhash64(cluster_key).alias("group")
    )
    estimates = [
        approx_count_distinct(column, 0.1)
        for column in ("task", "group", xxhash64("task", "group"))
    ]
    row_count, task_count, group_count, file_count = task_groups.agg(
        count("*"), *estimates
    ).first()
    has_enough_tasks = 2 * task_count >= min(
        group_count, scan.sparkSession.sparkContext.defaultParallelism
    )
    return (
        has_enough_tasks
        and file_count
        <= _SMALL_FILES_PER_GROUP * group_count + row_count / _MIN_ROWS_PER_FILE
    )


@dataclass(frozen=True)
class Layout:
    """The physical layout of a Parquet table.

    Attributes:
        schema: The row schema.
        partition: The string partition column. Partitions are overwritten and dropped as units.
        order: The sort columns within each file.
        derive: Computes ``partition`` when it is not part of the row schema.
        cluster: A clustering expression, finer than the partition, that colocates rows in files.
        per_micro_batch: Whether to subpartition by the streaming micro-batch or merge that wrote the rows.
        per_version: Whether each partition includes the version of its rows.
        key: The deduplication key for a table that stores each write separately. Readers see one row per key.
        precedence: The columns, compared in descending order, that determine which duplicate is kept.
        key_spans_partitions: Whether the same key can appear in multiple partitions.
    """

    schema: StructType
    partition: str
    order: tuple[str, ...] = ()
    derive: Callable[[], Column] | None = None
    cluster: Callable[[], Column] | None = None
    per_micro_batch: bool = False
    per_version: bool = False
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    key_spans_partitions: bool = False

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns, in directory order."""
        return [
            self.partition,
            *[MICRO_BATCH] * self.per_micro_batch,
            *[VERSION] * self.per_version,
        ]

    @property
    def columns(self) -> list[str]:
        """The schema's columns, followed by any partition columns not in the schema."""
        return list(dict.fromkeys([*self.schema.names, *self.partition_columns]))

    @property
    def stored_schema(self) -> StructType:
        """The schema in catalog order, with partition columns last."""
        data_types = {
            field.name: field.dataType
            for field in self.schema
            if field.name != self.partition
        }
        partition_types = {
            name: schemas.LONG if name == MICRO_BATCH else schemas.TEXT
            for name in self.partition_columns
        }
        return schemas.schema(**data_types, **partition_types)

    def streamed(self) -> Layout:
        """Return a copy for a streaming sink, where a retried micro-batch must overwrite its own output."""
        return replace(self, per_micro_batch=True)

    def versioned(self) -> Layout:
        """Return a copy for a table whose partitions point to immutable versions."""
        return replace(self, per_version=True)

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df`` if it is derived."""
        return df.withColumn(self.partition, self.derive()) if self.derive else df

    @property
    def group(self) -> Column:
        """The clustering key used to group rows into files."""
        key_fn = self.cluster or self.derive
        return key_fn() if key_fn else col(self.partition)

    def grouped(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Rebalance ``df`` by the clustering key to reduce the number of output files.

        Rebalancing coalesces small groups and splits skewed ones across tasks. Input that is already ``clustered``,
        such as rows read from a table with the same layout, skips the shuffle; see :func:`is_clustered`.
        """
        return (
            df
            if clustered
            else df.withColumn("_group", self.group)
            .hint("rebalance", "_group")
            .drop("_group")
        )

    def arrange(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Project ``df`` to the stored schema, apply :meth:`grouped` and sort within partitions."""
        projected = self.with_partition(df).select(*self.stored_schema.names)
        return self.grouped(projected, clustered).sortWithinPartitions(
            *self.partition_columns, *self.order
        )


def _id_bucket() -> Column:
    """Assign blocks of consecutive ids round-robin to a fixed number of buckets.

    Ids are allocated sequentially, so each merge touches only a few buckets.
    """
    return pmod(shiftright("id", _ID_BLOCK_BITS), lit(_ID_BUCKETS)).cast("string")


RAW = Layout(
    schemas.ENVELOPE,
    "ym",
    ("loaded_at", "batch_id"),
    derive=lambda: year_month("loaded_at"),
    cluster=lambda: floor_timestamp("loaded_at", HOUR_SECONDS),
)

# Shared by staging and prod, so that both can reference the same files.
EVENTS = Layout(schemas.STAGED_EVENT, "job_run_id", ("id",))

QUARANTINE = Layout(schemas.QUARANTINED_EVENT, "job_run_id", ("hashed_json",))

# Derive the month from job_run_id, so that a window's attempts can be looked up by its id alone.
STATISTICS = Layout(
    schemas.RUN_STATISTICS,
    "ym",
    ("job_run_id",),
    derive=lambda: substring("job_run_id", 2, 6),
)

STATISTICS_HISTORY = replace(STATISTICS, derive=lambda: year_month("window_start"))

TYPED_EVENTS = Layout(schemas.TYPED_EVENT, "job_run_id", ("id",))

REPAIRED_EVENTS = replace(
    EVENTS,
    schema=StructType(
        [*schemas.STAGED_EVENT, *schemas.schema(repairs=ArrayType(schemas.TEXT))]
    ),
)

# Keep the most recently loaded event per id, breaking ties by the latest merge.
EVENTS_BY_ID = Layout(
    schemas.EVENT,
    "id_bucket",
    ("id",),
    derive=_id_bucket,
    cluster=lambda: shiftright("id", _ID_RUN_BITS),
    per_micro_batch=True,
    key=("id",),
    precedence=(
        "source_loaded_at",
        MICRO_BATCH,
        "hashed_json",
        "batch_id",
        "event_type",
        "event_ts",
        "message",
    ),
)

QUARANTINE_ARCHIVE = Layout(
    schemas.QUARANTINED_EVENT,
    "ym",
    ("job_run_id", "hashed_json"),
    derive=lambda: year_month("loaded_at"),
    cluster=lambda: col("hashed_json"),
    per_micro_batch=True,
    key=("hashed_json", "job_run_id"),
    precedence=(
        "quarantined_at",
        "loaded_at",
        "batch_id",
        "error_count",
        "validation_errors",
    ),
    key_spans_partitions=True,
)

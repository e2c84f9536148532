"""Helpers for running ``foreachBatch`` handlers and writing micro-batches idempotently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.sources.pieces import SegmentedTable
from tidegate.sources.tables import UnsuitableTableError
from tidegate.storage import StoragePath

MicroBatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        progress_folder: The checkpoint location on shared storage. It is tied to the output tables: a new checkpoint
            restarts micro-batch numbering at 0 and therefore requires new tables.
        interval: The trigger interval, such as ``"1 minute"``. If omitted, the query processes all available data
            and stops.
    """

    progress_folder: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, handler: MicroBatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start or resume the query, passing each micro-batch and its number to ``handler``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", self.progress_folder
        )
        return writer.trigger(**trigger).foreachBatch(handler).start()

    def last_committed(self, spark: SparkSession) -> int:
        """Return the last committed micro-batch number, or -1 if none. Committed batches are never replayed."""
        commit_files = StoragePath(spark, f"{self.progress_folder}/commits").names()
        return max((int(name) for name in commit_files if name.isdigit()), default=-1)


def write_micro_batch(
    table: SegmentedTable, rows: DataFrame, number: int, clustered: bool = False
) -> None:
    """Write a micro-batch as its own segment, replacing the output of any earlier attempt at the same batch."""
    if not isinstance(table, SegmentedTable):
        raise UnsuitableTableError(
            f"{table.name} must be a PiecewiseTable, or a late row would replace its window"
        )
    table.add_piece(rows, number, clustered)


def read_prior_micro_batches(
    table: SegmentedTable, partitions: Iterable[str], number: int
) -> DataFrame:
    """Read the rows earlier micro-batches wrote to these partitions, excluding any failed attempt at this batch."""
    return table.ensure().read(partitions, through=number - 1)

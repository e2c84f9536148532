"""Tables written as numbered segments ("pieces"), such as one per micro-batch, and compacted later.

Segment ``n`` of a partition holds the rows added by write ``n``. Compaction merges segments 0 to ``n`` into a single
segment numbered ``-n - 1``. Once it exists, readers skip the segments it supersedes, so it does not matter when those
are dropped, or whether write ``n`` is retried afterwards.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, lit, pmod, xxhash64

from tidegate.functions.literals import map_literal
from tidegate.operators.groups import first_per_key
from tidegate.sources.layouts import MICRO_BATCH
from tidegate.sources.tables import ReplaceableTable
from tidegate.storage import partition_folder

ROWS_PER_FILE = 1_000_000
# A partition is compacted once it has been idle for this many writes, or has accumulated this many segments.
COMPACTION_PERIOD = 64
SegmentsByPartition = Mapping[str, list[int]]


class SegmentedTable(ReplaceableTable):
    """A table subpartitioned by micro-batch. If the layout has a key, rows are deduplicated in precedence order."""

    def add_piece(self, rows: DataFrame, number: int, clustered: bool = False) -> None:
        """Write ``rows`` as segment ``number``, overwriting any earlier attempt at the same write.

        Write numbers must increase. Eligible partitions are also compacted every ``COMPACTION_PERIOD`` writes.
        """
        rows = self._winners(rows.withColumn(MICRO_BATCH, lit(number).cast("bigint")))
        self.ensure().overwrite(rows, clustered=clustered)
        if number and number % COMPACTION_PERIOD == 0:
            to_compact = [
                partition
                for partition, numbers in self.pieces().items()
                if len(numbers) >= COMPACTION_PERIOD
                or max(map(_last_write_number, numbers)) <= number - COMPACTION_PERIOD
            ]
            self.compact(number - 1, to_compact)

    def next_number(self) -> int:
        """Return the next write number, for writes that have no streaming micro-batch id."""
        return max(
            (
                _last_write_number(int(number)) + 1
                for _, number in self.ensure().directories()
            ),
            default=0,
        )

    def pieces(self, partitions: Iterable[str] | None = None) -> SegmentsByPartition:
        """List the segments in the given partitions (default: all), including superseded segments."""
        segments = defaultdict(list)
        for partition, number in self.directories(partitions):
            segments[partition].append(int(number))
        return dict(segments)

    def read(
        self, partitions: Iterable[str] | None = None, through: float = math.inf
    ) -> DataFrame:
        """Read the given partitions (default: all), up to and including write number ``through``."""
        active = _active_segments(self.pieces(partitions), through)
        needs_dedup = self.layout.key_spans_partitions or any(
            len(numbers) > 1 for numbers in active.values()
        )
        return self._winners(self._read(active)) if needs_dedup else self._read(active)

    def compact(
        self, through: float = math.inf, partitions: Iterable[str] | None = None
    ) -> set[str]:
        """Compact each partition's segments up to write ``through`` and return the rewritten partitions.

        If a stream is running, ``through`` must be a committed write. Partitions that are already compact are
        skipped, and superseded and empty segments are dropped.
        """
        segments = self.pieces(partitions)
        partition = self.layout.partition
        candidates = {
            name: numbers
            for name, numbers in _active_segments(segments, through).items()
            if max(numbers) >= 0
        }
        by_partition = self._read(candidates).groupBy(partition)
        counts = by_partition.agg(
            count("*"), count_distinct("_metadata.file_path")
        ).collect()
        sizes = {
            name: (row_count, file_count) for name, row_count, file_count in counts
        }
        target_files = {
            name: math.ceil(row_count / ROWS_PER_FILE)
            for name, (row_count, _) in sizes.items()
        }
        to_compact = {
            name: n
            for name, n in target_files.items()
            if len(candidates[name]) > 1 or sizes[name][1] > n
        }
        if to_compact:
            self.overwrite(
                self._merged(
                    {name: candidates[name] for name in to_compact}, to_compact
                ),
                clustered=True,
            )
        self.drop_directories(
            (name, str(n))
            for name in set(candidates) - set(sizes)
            for n in candidates[name]
        )
        self.drop_superseded(segments)
        return set(to_compact)

    def drop_superseded(self, partitions: Iterable[str]) -> None:
        """Drop the segments in the given partitions that are superseded by a compacted segment."""
        segments = self.pieces(partitions)
        active = _active_segments(segments, math.inf)
        self.drop_directories(
            (name, str(n))
            for name in segments
            for n in {*segments[name]} - {*active[name]}
        )

    def _merged(
        self, segments: SegmentsByPartition, file_counts: Mapping[str, int]
    ) -> DataFrame:
        """Merge the segments under their compacted segment number, repartitioned so one task writes each file."""
        partition = col(self.layout.partition)
        df = self._winners(self._read(segments))
        new_numbers = {
            name: -max(map(_last_write_number, numbers)) - 1
            for name, numbers in segments.items()
        }
        # Without a key, hash on source file and row index, which also spreads large groups of duplicates.
        hash_columns = (
            [self.layout.group]
            if self.layout.key
            else ["_metadata.file_path", "_metadata.row_index"]
        )
        file_index = pmod(
            xxhash64(*hash_columns), map_literal(file_counts, "bigint")[partition]
        )
        assigned = df.withColumns(
            {
                MICRO_BATCH: map_literal(new_numbers, "bigint")[partition],
                "_file": file_index,
            }
        )
        return assigned.repartition(partition, "_file")

    def _read(self, segments: SegmentsByPartition) -> DataFrame:
        """Read exactly these segments. If compaction removes one first, the read fails instead of missing rows."""
        paths = [
            f"{self.location}/{partition_folder(self.spark, self.layout.partition, name)}/{MICRO_BATCH}={number}"
            for name, numbers in segments.items()
            for number in numbers
        ]
        if not paths:
            return super().read([])
        reader = self.spark.read.schema(self.layout.stored_schema).option(
            "basePath", self.location
        )
        return reader.parquet(*paths).select(*self.layout.columns)

    def _winners(self, rows: DataFrame) -> DataFrame:
        if not self.layout.key:
            return rows
        return first_per_key(
            rows, self.layout.key, list(map(desc, self.layout.precedence))
        )


def _last_write_number(number: int) -> int:
    return number if number >= 0 else -number - 1


def _active_segments(
    segments: SegmentsByPartition, through: float
) -> SegmentsByPartition:
    """Return each partition's latest compacted segment and any later segments up to write ``through``."""
    active = {}
    for name, numbers in segments.items():
        first_uncompacted = max(-min(numbers), 0)
        active[name] = [
            n
            for n in numbers
            if n == -first_uncompacted < 0 or first_uncompacted <= n <= through
        ]
    return {name: numbers for name, numbers in active.items() if numbers}

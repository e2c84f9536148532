"""Gap-free, globally ordered sequence numbers without a single-partition window."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from tidegate.functions.literals import array_literal
from tidegate.session import checkpoint_rows

MAX_ID = 2**63 - 1
# monotonically_increasing_id() stores the row position in this many low bits, and the partition id above them.
_POSITION_BITS = 33
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 1_000_000


class NumberedRows(NamedTuple):
    """Numbered rows and the new high-water mark (the last number assigned)."""

    rows: DataFrame
    last: int


class Reservation(NamedTuple):
    """Blocks with their ``offset``, the block count, and the range of sequence numbers reserved for them."""

    blocks: DataFrame
    block_count: int
    numbers: range


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, after: int = 0
) -> NumberedRows:
    """Add ``output_col`` with sequence numbers ``after + 1`` to ``after + n``, ascending by ``order_by``.

    The rows are range-partitioned, sorted and checkpointed, so numbers are stable if an executor is lost. A row's
    number is its position in its partition plus the sizes of the preceding partitions; only those sizes are collected.
    Ties are split by input partition, which spreads even a very large group of duplicates across many tasks.
    """
    sorted_df = checkpoint_rows(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, monotonically_increasing_id().alias("_place"))
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    offsets = _partition_offsets(
        dict(sorted_df.groupBy(partition_id).count().collect()), after
    )
    sequence_number = array_literal(offsets, "bigint")[partition_id] + position + 1
    return NumberedRows(
        sorted_df.withColumn(output_col, sequence_number).drop("_place"), offsets[-1]
    )


def reserve_numbers(
    blocks: DataFrame, order_by: Sequence[str], size_col: str, after: int = 0
) -> Reservation:
    """Reserve ``size_col`` sequence numbers for each block, starting after its assigned ``offset``.

    Blocks are sorted ascending by ``order_by``, which must be unique. Together with :func:`number_in_blocks`, this
    numbers wide rows while sorting and checkpointing only their block sizes.
    """
    ranged_df = checkpoint_rows(
        blocks.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    range_stats = (
        ranged_df.groupBy("_range")
        .agg(F.sum(size_col).alias("rows"), count("*").alias("blocks"))
        .collect()
    )
    offsets = _partition_offsets(
        {row["_range"]: row.rows for row in range_stats}, after
    )
    local_offset = F.sum(size_col).over(
        Window.partitionBy("_range").orderBy(*order_by)
    ) - col(size_col)
    offsets_df = ranged_df.withColumn(
        "offset", array_literal(offsets, "bigint")[col("_range")] + local_offset
    ).drop("_range")
    return Reservation(
        offsets_df,
        sum(row.blocks for row in range_stats),
        range(after + 1, offsets[-1] + 1),
    )


def number_in_blocks(
    df: DataFrame, order_by: str, output_col: str, reserved_range: range
) -> DataFrame:
    """Add ``output_col`` with sequence numbers from ``reserved_range`` to rows that have their block's ``offset``.

    ``order_by`` must be unique within a block. Each task numbers a contiguous range and returns its rows in that order.
    """
    rows_per_core = math.ceil(
        len(reserved_range) / df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_task = min(max(rows_per_core, _MIN_ROWS_PER_TASK), _MAX_ROWS_PER_TASK)
    partition_id = expr(
        f"int((offset - {reserved_range.start - 1}) div {rows_per_task})"
    )
    window_spec = (
        Window.partitionBy("_task")
        .orderBy("offset", order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("_task", partition_id)
        .repartitionById(
            max(math.ceil(len(reserved_range) / rows_per_task), 1), "_task"
        )
        .withColumn(
            output_col,
            first("offset").over(window_spec) + row_number().over(window_spec),
        )
        .drop("_task", "offset")
    )


def _partition_offsets(sizes: Mapping[int, int], after: int) -> list[int]:
    """Return the last number assigned before each partition, followed by the new high-water mark."""
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=after
        )
    )
    if offsets[-1] > MAX_ID:
        raise OverflowError(
            f"{offsets[-1] - after} numbers after {after} do not fit 64 bits"
        )
    return offsets

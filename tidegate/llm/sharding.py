"""Balanced, stable shard assignment using Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their next free slot
in round-robin order. Slot counts differ by at most one, and few slots are reassigned when a shard is added or removed.
See Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016).
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count, cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tidegate.llm.runtime import get_unique_column_name

DEFAULT_SLOTS = 65_537
# Cap the lookup table size because it is broadcast.
MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """Lookup table mapping each slot to the name of the shard that owns it."""

    owners: tuple[str, ...]

    @classmethod
    def build(
        cls, shards: Iterable[str] | Mapping[str, int], num_slots: int = DEFAULT_SLOTS
    ) -> ShardTable:
        """Build a table from shard names, or from a mapping of name to weight (slots claimed per round).

        The order of the names does not matter. With 100 or more slots per unit of weight, imbalance is within 1%.
        """
        weights = shards if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
        if not 2 <= num_slots <= MAX_SLOTS or any(
            num_slots % factor == 0 for factor in range(2, math.isqrt(num_slots) + 1)
        ):
            raise ValueError(
                f"the number of slots must be a prime of at most {MAX_SLOTS}, got {num_slots}"
            )
        if min(weights.values(), default=0) < 1 or sum(weights.values()) > num_slots:
            raise ValueError(
                f"give one or more shards, with positive weights that add up to at most {num_slots}"
            )

        permutations = {name: _slot_permutation(name, num_slots) for name in weights}
        fill_order = [name for name in sorted(weights) for _ in range(weights[name])]
        owners: list[str | None] = [None] * num_slots
        for name in islice(cycle(fill_order), num_slots):
            owners[
                next(slot for slot in permutations[name] if owners[slot] is None)
            ] = name
        return cls(tuple(owners))


def assign_shards(
    df: DataFrame, table: ShardTable, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns using one hash and one broadcast lookup per row, without a shuffle.

    Keys are hashed as strings, so assignments stay the same when ids are widened from 32 to 64 bits. Rows with equal
    keys, including null keys, go to the same shard. To spread a hot key, add a salt column to ``key_cols``.
    """
    slot = pmod(
        xxhash64(*(col(column).cast("string") for column in key_cols)),
        lit(len(table.owners)),
    )
    slot_col = get_unique_column_name(df, "_slot")
    shard_col = get_unique_column_name(df, "_shard")
    lookup_table = pa.table(
        {
            slot_col: pa.array(range(len(table.owners)), pa.int64()),
            shard_col: table.owners,
        }
    )
    joined = df.join(
        broadcast(df.sparkSession.createDataFrame(lookup_table)), slot == col(slot_col)
    )
    return joined.withColumns({"slot": col(slot_col), "shard": col(shard_col)}).drop(
        slot_col, shard_col
    )


def find_reassigned_rows(
    df: DataFrame,
    old_table: ShardTable,
    new_table: ShardTable,
    key_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the rows whose shard differs between two tables, with ``old_shard`` alongside the new assignment."""
    old_assignments = assign_shards(df, old_table, key_cols).withColumn(
        "old_shard", col("shard")
    )
    return assign_shards(old_assignments, new_table, key_cols).filter(
        col("shard") != col("old_shard")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows to a new Parquet directory partitioned by ``shard``. Spark splits large shards across tasks."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(name: str, num_slots: int) -> Iterator[int]:
    """Return a shard's slot preference order. Any stride visits every slot because ``num_slots`` is prime."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % num_slots
    stride = int.from_bytes(digest[8:16]) % (num_slots - 1) + 1
    return (position % num_slots for position in count(offset, stride))

"""Shared helpers for inner product search: partition vectors into bounded shards and send query blocks to each."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tidegate.llm.arrays import (
    flatten,
    nest,
    sizes_to_offsets,
    positions_within_runs,
    concat_ranges,
)
from tidegate.llm.runtime import prepare

# Takes a shard's rows and a query matrix, and yields batches of candidate (query index, row index) pairs.
# All candidates for a query must be in the same batch.
SearchFunction = Callable[
    [pa.Table, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]
MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Shards:
    """Rows annotated with their vector dimension (``dims``) and a ``shard`` index less than ``count``."""

    rows: DataFrame
    count: int

    def grouped(self) -> GroupedData:
        """Repartition to one task per shard, and group each shard by vector dimension."""
        return self.rows.repartitionById(self.count, "shard").groupBy("shard", "dims")


def select_valid_vectors(
    rows: DataFrame, key: str, vector: str, element_type: str = "double"
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a non-empty vector of finite, non-null values."""
    values = col(vector).cast(f"array<{element_type}>")
    all_finite = forall(values, lambda value: F.abs(value.cast("double")) < math.inf)
    valid_rows = rows.filter(col(key).isNotNull() & (size(values) > 0) & all_finite)
    return valid_rows.select(col(key).cast("long").alias("id"), values.alias("vector"))


def shard_vectors(vectors: DataFrame, shard_size: int) -> Shards:
    """Hash vectors by id into shards of about ``shard_size`` rows, so duplicates and clusters are spread evenly."""
    prepare(vectors.sparkSession)
    num_shards = max(math.ceil(vectors.count() / shard_size), 1)
    shard = pmod(xxhash64("id"), lit(num_shards))
    return Shards(
        vectors.withColumns({"dims": size("vector"), "shard": shard.cast("int")}),
        num_shards,
    )


def to_matrix(rows: pa.Table) -> np.ndarray:
    """Convert the ``vector`` column of a non-empty table to a matrix."""
    return flatten(rows["vector"])[0].reshape(len(rows), -1)


def deduplicate_by_id(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct ids in ascending order, with the lexicographically smallest vector for each."""
    ids = rows["id"].to_numpy()
    vectors = to_matrix(rows)
    order = np.lexsort([*vectors.T[::-1], ids])
    order = order[positions_within_runs(ids[order]) == 0]
    return ids[order], vectors[order]


def distinct_points(rows: pa.Table) -> pa.Table:
    """Return one row per distinct ``vector`` in a shard, with its ``ids`` in ascending order."""
    ids, vectors = deduplicate_by_id(rows)
    points, inverse, id_counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    return pa.table(
        {
            "dims": pa.repeat(rows["dims"][0], len(points)),
            "shard": pa.repeat(rows["shard"][0], len(points)),
            "ids": nest(ids[np.argsort(inverse.ravel(), kind="stable")], id_counts),
            "vector": nest(points.ravel(), np.full(len(points), points.shape[1])),
        }
    )


def search_shards(
    points: Shards, queries: DataFrame, k: int, block_size: int, search: SearchFunction
) -> DataFrame:
    """Return each query's top ``k`` candidates across shards as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each task holds one shard of :func:`distinct_points` and one block of queries. It computes exact scores for the
    candidates from ``search`` and emits at most ``k`` per query.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    blocks = shard_vectors(queries, block_size)
    score_type = points.rows.schema["vector"].dataType.elementType.simpleString()

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        empty_ids = block["id"][:0]
        results = [
            pa.table(
                {
                    "query_id": empty_ids,
                    "vec_id": empty_ids,
                    "score": flatten(block["vector"])[0][:0],
                }
            )
        ]
        if len(shard) and len(block):
            query_ids, query_vectors = deduplicate_by_id(block)
            results += [
                _select_top_k(shard, query_ids, query_vectors, *candidates, k)
                for candidates in search(shard, query_vectors)
            ]
        return pa.concat_tables(results)

    def replicate_and_group(
        shards: Shards, num_replicas: int, partition_expr: str
    ) -> GroupedData:
        replicated = shards.rows.withColumn(
            "other", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        keyed = replicated.withColumn("meeting", expr(partition_expr)).drop(
            "other", "shard"
        )
        return keyed.repartitionById(points.count * blocks.count, "meeting").groupBy(
            "meeting", "dims"
        )

    point_groups = replicate_and_group(
        points, blocks.count, f"shard * {blocks.count} + other"
    )
    query_groups = replicate_and_group(
        blocks, points.count, f"other * {blocks.count} + shard"
    )
    results = point_groups.cogroup(query_groups).applyInArrow(
        search_block, f"query_id long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _exact_scores(
    queries: np.ndarray, query_indices: np.ndarray, points: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute inner products one component at a time, so a pair of vectors gets the same score in every task."""

    def max_abs(vectors: np.ndarray) -> int:
        return max(int(vectors.max()), -int(vectors.min()))

    may_overflow = (
        points.dtype.kind == "i"
        and max_abs(queries) * max_abs(points) * points.shape[1] > MAX_LONG
    )
    score_dtype = object if may_overflow else points.dtype
    scores = sum(
        query_col[query_indices].astype(score_dtype) * point_col[rows]
        for query_col, point_col in zip(queries.T, points.T)
    )
    return scores.clip(-MAX_LONG, MAX_LONG).astype(np.int64) if may_overflow else scores


def _select_top_k(
    shard: pa.Table,
    query_ids: np.ndarray,
    queries: np.ndarray,
    query_indices: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> pa.Table:
    scores = _exact_scores(queries, query_indices, to_matrix(shard), rows)
    ids, id_counts = flatten(shard["ids"])
    # Ties go to the lowest id, so the first k + 1 ids of a vector suffice, even if one of them is the query itself.
    counts = np.minimum(id_counts[rows], k + 1)
    vec_ids = ids[concat_ranges(sizes_to_offsets(id_counts)[rows], counts)]
    query_ids = np.repeat(query_ids[query_indices], counts)
    scores = np.repeat(scores, counts)
    order = np.lexsort([vec_ids, -scores, query_ids])
    order = order[vec_ids[order] != query_ids[order]]
    order = order[positions_within_runs(query_ids[order]) < k]
    return pa.table(
        {"query_id": query_ids[order], "vec_id": vec_ids[order], "score": scores[order]}
    )

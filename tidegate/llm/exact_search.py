"""Exact top-k search by inner product, with cover trees over both the queries and the data."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, transform, when
from pyspark.sql.types import IntegralType

from tidegate.llm.cover_tree import CoverTree, dual_tree_search
from tidegate.llm.vector_shards import (
    Shards,
    shard_vectors,
    distinct_points,
    to_matrix,
    search_shards,
    select_valid_vectors,
)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to int64 as ``floor(scale * x)`` in double precision. Non-finite values become null."""

    def quantize_component(value: Column) -> Column:
        double_value = value.cast("double")
        return when(F.abs(double_value) < math.inf, floor(double_value * scale))

    return transform(vector, quantize_component)


def exact_top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    shard_size: int = 9_000,
    block_size: int = 9_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` largest inner products per query.

    Ties are broken by ascending id. Scores are integers if both inputs have integer components, and doubles otherwise.
    A query never matches its own id or a vector of a different dimension. Pruning effectiveness depends on the data's
    intrinsic dimension; in the worst case, the cost is that of blocked matrix multiplication.

    Rows are skipped if the id is null, or if the vector is null, empty or has a null or non-finite component. Zero
    vectors are included. Rows are deduplicated by id, keeping the lexicographically smallest vector. Integer scores
    that overflow 64 bits are clamped to the largest representable value.
    """
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in (vectors_df, queries_df)
    )
    dtype = "long" if is_integral else "double"
    valid_vectors_df, valid_queries_df = (
        select_valid_vectors(df, id_col, vector_col, dtype)
        for df in (vectors_df, queries_df)
    )

    def search_shard(
        shard: pa.Table, query_matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Fetch one extra candidate because the query's own row may be in the top k.
        return dual_tree_search(
            CoverTree(query_matrix), CoverTree(to_matrix(shard)), k + 1
        )

    shards = shard_vectors(valid_vectors_df, shard_size)
    point_schema = f"dims int, shard int, ids array<long>, vector array<{dtype}>"
    points_df = shards.grouped().applyInArrow(distinct_points, point_schema)
    return search_shards(
        Shards(points_df, shards.count), valid_queries_df, k, block_size, search_shard
    )

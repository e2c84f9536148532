"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists

from tidegate.llm.arrays import flatten, nest, sizes_to_parent_indices, concat_ranges
from tidegate.llm.pruned_graph import (
    NUM_ENTRY_NODES,
    NO_NODE,
    beam_search,
    build_graph,
    to_single_precision,
)
from tidegate.llm.vector_shards import (
    Shards,
    shard_vectors,
    distinct_points,
    to_matrix,
    search_shards,
    select_valid_vectors,
)
from tidegate.session import checkpoint_rows

_NODE_SCHEMA = "dims int, shard int, ids array<long>, vector array<double>, node int, neighbours array<int>"


def build_index(
    vectors_df: DataFrame,
    max_degree: int = 32,
    beam_width: int = 48,
    relaxation: float = 1.2,
    shard_size: int = 9_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build a graph index that can be saved as a table: one row per ``shard`` and ``node``, with its ``neighbours``.

    All valid rows are indexed, without sampling. Identical vectors in a shard share a node. Rows are skipped if the id
    is null, or if the vector is null, empty, zero or has a null or non-finite component. Rows are deduplicated by id,
    keeping the lexicographically smallest vector. The result is independent of input row order.
    """

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        nodes = distinct_points(shard)
        nodes = nodes.take(np.random.default_rng(0).permutation(len(nodes)))
        graph = build_graph(
            to_single_precision(to_matrix(nodes)), max_degree, beam_width, relaxation
        )
        indexed_nodes = nodes.append_column(
            "node", pa.array(range(len(nodes)), pa.int32())
        )
        return indexed_nodes.append_column(
            "neighbours", nest(graph[graph != NO_NODE], (graph != NO_NODE).sum(axis=1))
        )

    shards = shard_vectors(
        _filter_nonzero_vectors(vectors_df, id_col, vector_col), shard_size
    )
    return checkpoint_rows(
        shards.grouped().applyInArrow(build_shard_graph, _NODE_SCHEMA)
    )


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    beam_width: int = 160,
    block_size: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` inner products.

    Runs a beam search on each shard; a larger ``beam_width`` improves recall. Scores are exact in double precision, and
    ties are broken by ascending id. A query never matches its own id or a vector of a different dimension. Queries are
    filtered by the same rules as in :func:`build_index`.
    """

    def search_shard(
        shard: pa.Table, query_matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        node_to_row = np.argsort(shard["node"].to_numpy())
        neighbours, degrees = flatten(shard["neighbours"])
        graph = np.full((len(shard), degrees.max() or 1), NO_NODE, np.int32)
        graph[sizes_to_parent_indices(degrees), concat_ranges(0, degrees)] = (
            node_to_row[neighbours]
        )
        # Nodes with no incoming edges are reachable only as entry points.
        entry_nodes = np.union1d(
            node_to_row[:NUM_ENTRY_NODES], np.setdiff1d(node_to_row, graph)
        )
        points = to_single_precision(to_matrix(shard))
        queries = to_single_precision(query_matrix, together=False)
        offset = 0
        for candidates in beam_search(
            points, graph, entry_nodes, queries, max(beam_width, k + 1)
        ):
            query_indices, beam_indices = np.nonzero(candidates != NO_NODE)
            yield offset + query_indices, candidates[query_indices, beam_indices]
            offset += len(candidates)

    shards = Shards(index_df, (index_df.agg(F.max("shard")).first()[0] or 0) + 1)
    return search_shards(
        shards,
        _filter_nonzero_vectors(queries_df, id_col, vector_col),
        k,
        block_size,
        search_shard,
    )


def _filter_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return select_valid_vectors(df, id_col, vector_col).filter(
        exists("vector", lambda value: value != 0)
    )

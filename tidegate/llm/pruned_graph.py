"""Batched construction and search of a robust-pruned, directed nearest-neighbour graph over one shard's points.

See Subramanya et al., "DiskANN" (2019), and for insertion in doubling batches Manohar et al., "ParlayANN" (2024).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidegate.llm.arrays import positions_within_runs

NO_NODE = -1
# Searches use the first N nodes as entry points to avoid getting stuck in a single dense cluster.
NUM_ENTRY_NODES = 64
# Searches or prunes per batch, sized to keep their vectors in the CPU cache.
_BATCH_SIZE = 96
# A beam entry packs the negated score, the node id and an "expanded" flag into one integer that sorts best first.
_EMPTY_ENTRY = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1
_MAX_MAGNITUDE = 1e15


def to_single_precision(vectors: np.ndarray, together: bool = True) -> np.ndarray:
    """Rescale non-zero vectors to float32 with magnitude near 1, by a shared factor if ``together``, else per vector.

    Outliers are scaled down separately, so their squares do not overflow and the other vectors do not underflow.
    """
    magnitudes = np.abs(vectors).max(axis=1, keepdims=True)
    return (
        vectors
        / (
            np.maximum(np.median(magnitudes), magnitudes / _MAX_MAGNITUDE)
            if together
            else magnitudes
        )
    ).astype(np.float32)


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, relaxation: float
) -> np.ndarray:
    """Return the out-neighbours of each point, padded with ``NO_NODE``. The points should be in random order.

    Each point is inserted by searching the current graph and linking to a pruned subset of the results. Reverse edges
    are then added, and the affected neighbour lists are pruned again.
    """
    graph = np.full((len(points), degree), NO_NODE, np.int32)
    entry_nodes = np.arange(min(NUM_ENTRY_NODES, len(points)))
    graph[entry_nodes] = robust_prune(
        points,
        entry_nodes,
        np.tile(entry_nodes, (len(entry_nodes), 1)),
        degree,
        relaxation,
    )
    num_inserted = len(entry_nodes)
    while num_inserted < len(points):
        nodes = np.arange(
            num_inserted,
            min(num_inserted + max(num_inserted // 4, NUM_ENTRY_NODES), len(points)),
        )
        candidates = np.concatenate(
            list(beam_search(points, graph, entry_nodes, points[nodes], beam_width))
        )
        graph[nodes] = robust_prune(points, nodes, candidates, degree, relaxation)
        _add_reverse_edges(points, graph, nodes, relaxation)
        num_inserted += len(nodes)
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its candidates, highest score first.

    A candidate is pruned once a selected neighbour is ``relaxation`` times closer to it than the node is. A factor
    above 1 keeps some longer edges, which shorten searches.
    """
    selected = np.full((len(nodes), degree), NO_NODE, np.int32)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch_nodes = nodes[start : start + _BATCH_SIZE]
        batch_candidates = candidates[start : start + _BATCH_SIZE]
        rows = np.arange(len(batch_nodes))
        vectors = points.take(batch_candidates, axis=0)
        scores = np.where(
            (batch_candidates == NO_NODE) | (batch_candidates == batch_nodes[:, None]),
            -np.inf,
            _inner_products(vectors, points[batch_nodes]),
        )
        vectors -= points[batch_nodes, None]
        gram_matrices = vectors @ vectors.transpose(0, 2, 1)
        sq_dist_to_node = np.einsum("nii->ni", gram_matrices).copy()
        for slot in range(degree):
            best = scores.argmax(axis=1)
            selected[start + rows, slot] = np.where(
                scores[rows, best] > -np.inf, batch_candidates[rows, best], NO_NODE
            )
            sq_dist_to_best = (
                sq_dist_to_node
                + sq_dist_to_node[rows, best, None]
                - 2 * gram_matrices[rows, best]
            )
            scores[relaxation**2 * sq_dist_to_best <= sq_dist_to_node] = scores[
                rows, best
            ] = -np.inf
    return selected


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> Iterator[np.ndarray]:
    """Yield the top ``beam_width`` nodes found for each query, one batch at a time, padded with ``NO_NODE``.

    Each search expands its best unexpanded node until every node in its beam is expanded.
    """
    for start in range(0, len(queries), _BATCH_SIZE):
        batch_queries = queries[start : start + _BATCH_SIZE]
        # Column 0 is reserved for NO_NODE.
        visited = np.zeros((len(batch_queries), len(points) + 1), bool)
        visited[:, 1 + entry_nodes] = visited[:, 0] = True
        initial_entries = _pack_beam_entries(
            batch_queries @ points[entry_nodes].T, entry_nodes
        )
        padding = np.full((len(batch_queries), beam_width), _EMPTY_ENTRY)
        beams = np.sort(np.hstack([initial_entries, padding]), axis=1)[:, :beam_width]
        active = np.arange(len(batch_queries))
        while len(active):
            active_beams = beams[active]
            rows = np.arange(len(active))
            first_unexpanded = (active_beams & 1).argmin(axis=1)
            neighbours = graph.take(
                active_beams[rows, first_unexpanded] >> 1 & _NODE_MASK, axis=0
            )
            active_beams[rows, first_unexpanded] |= 1
            candidates = _pack_beam_entries(
                _inner_products(points.take(neighbours, axis=0), batch_queries[active]),
                neighbours,
            )
            flat_indices = active[:, None] * (len(points) + 1) + 1 + neighbours
            candidates = np.where(visited.take(flat_indices), _EMPTY_ENTRY, candidates)
            visited.put(flat_indices, True)
            beams[active] = active_beams = np.sort(
                np.hstack([active_beams, candidates]), axis=1
            )[:, :beam_width]
            active = active[np.bitwise_and.reduce(active_beams, axis=1) & 1 == 0]
        yield np.where(beams == _EMPTY_ENTRY, NO_NODE, beams >> 1 & _NODE_MASK)


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, relaxation: float
) -> None:
    """Link each new node's neighbours back to it and re-prune. Neighbours with many candidates take several rounds."""
    degree = graph.shape[1]
    rows, slots = np.nonzero(graph[nodes] != NO_NODE)
    order = np.argsort(graph[nodes[rows], slots], kind="stable")
    sources = nodes[rows[order]]
    targets = graph[nodes[rows[order]], slots[order]]
    edges_per_round = max(degree // 2, 1)
    rounds, columns = np.divmod(positions_within_runs(targets), edges_per_round)
    for round_index in range(rounds.max(initial=-1) + 1):
        in_round = rounds == round_index
        unique_targets, rows = np.unique(targets[in_round], return_inverse=True)
        candidates = np.full((len(unique_targets), edges_per_round), NO_NODE)
        candidates[rows, columns[in_round]] = sources[in_round]
        graph[unique_targets] = robust_prune(
            points,
            unique_targets,
            np.hstack([graph[unique_targets], candidates]),
            degree,
            relaxation,
        )


def _inner_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (vectors @ queries[:, :, None])[:, :, 0]


def _pack_beam_entries(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    # Negative floats sort in reverse when viewed as integers, so flip all their bits except the sign bit.
    return (bits ^ (bits >> 31 & _NODE_MASK)).astype(np.int64) << 32 | nodes << 1

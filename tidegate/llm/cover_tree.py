"""Cover trees and a dual-tree traversal that prunes node pairs during maximum inner product search.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006), and Curtin and Ram, "Dual-tree Fast Exact Max-kernel
Search" (2014).
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np

from tidegate.llm.arrays import sizes_to_offsets, split_by_budget, concat_ranges

_BASE = 1.3
# Nodes with at most this many points are split directly into leaves.
_LEAF_POINTS = 16
# Maximum number of nearby queries batched for the final descent, which uses one matrix product per level.
_GROUP_POINTS = 64
# Pad radii by this fraction of the point norms so that rounding errors never prune a true result or a tie.
_TOLERANCE = 1e-9


class CoverTree:
    """Cover tree in which each node has a centre point and a radius covering all its points. Node 0 is the root.

    At the scale ``base ** i`` just below a node's radius, child centres are more than that scale apart and each child's
    points lie within that scale of its centre. The first child inherits its parent's centre.
    """

    def __init__(self, points: np.ndarray) -> None:
        # Uniform scaling preserves the ranking and keeps squared values within floating-point range.
        self.points = points / (np.abs(points.astype(np.float64)).max() or 1)
        self._squares = np.einsum("nd,nd->n", self.points, self.points)
        # Each node's points form a contiguous slice of this permutation, with the centre first.
        self.order = np.arange(len(points))
        nodes, queue = [], deque([(0, len(points))])
        while queue:
            start, size = queue.popleft()
            radius, child_sizes = (
                self._split(self.order[start : start + size]) if size > 1 else (0.0, [])
            )
            nodes.append((start, size, radius, len(child_sizes)))
            if child_sizes:
                queue.extend(
                    zip((start + sizes_to_offsets(child_sizes)).tolist(), child_sizes)
                )
        self.starts, self.sizes, radii, self.child_counts = map(np.array, zip(*nodes))
        self.first_children = 1 + sizes_to_offsets(self.child_counts)[:-1]
        self.centres = self.order[self.starts]
        self.lengths = np.sqrt(self._squares[self.centres])
        self.radii = radii + _TOLERANCE * (self.lengths + radii)
        leaves = np.flatnonzero(self.child_counts == 0)
        self._leaves = leaves[np.argsort(self.starts[leaves])]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes."""
        return concat_ranges(self.first_children[nodes], self.child_counts[nodes])

    def leaves(self, nodes: np.ndarray) -> np.ndarray:
        """Return the leaves under the given nodes, one per point."""
        return self._leaves[concat_ranges(self.starts[nodes], self.sizes[nodes])]

    def _split(self, members: np.ndarray) -> tuple[float, list[int]]:
        """Partition ``members`` in place by child, and return the node's radius and child sizes."""
        distances = np.linalg.norm(
            self.points[members] - self.points[members[0]], axis=1
        )
        radius = distances.max()
        if len(members) <= _LEAF_POINTS or not radius:
            return radius, [1] * len(members)
        scale = min(
            _BASE ** (math.ceil(math.log(radius, _BASE)) - 1), np.nextafter(radius, 0)
        )
        children = [members[distances <= scale]]
        remaining = members[distances > scale]
        points = self.points[remaining]
        while len(remaining):
            is_covered = (
                self._squares[remaining]
                + self._squares[remaining[0]]
                - 2 * (points @ points[0])
                <= scale**2
            )
            is_covered[0] = True
            children.append(remaining[is_covered])
            uncovered = ~is_covered if len(children[-1]) > 1 else slice(1, None)
            remaining = remaining[uncovered]
            points = points[uncovered]
        members[:] = np.concatenate(children)
        return radius, [len(child) for child in children]


def dual_tree_search(
    query_tree: CoverTree, data_tree: CoverTree, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate (query, data) index pairs that include each query's top ``k`` and all ties."""
    stack = [(np.array([0]), np.array([0]))]
    while stack:
        node, frontier = stack.pop()
        frontier, _ = _descend(
            query_tree, node, data_tree, frontier, k, query_tree.radii[node[0]]
        )
        children = (
            query_tree.children(node) if query_tree.child_counts[node[0]] else node
        )
        is_small = query_tree.sizes[children] <= _GROUP_POINTS
        stack.extend((child, frontier) for child in children[~is_small, None])
        for batch in split_by_budget(
            query_tree.sizes[children[is_small]], _GROUP_POINTS
        ):
            leaves = query_tree.leaves(children[is_small][batch])
            candidates, is_candidate = _descend(
                query_tree, leaves, data_tree, frontier, k, 0
            )
            query_indices, candidate_indices = np.nonzero(is_candidate)
            yield query_tree.centres[leaves[query_indices]], data_tree.centres[
                candidates[candidate_indices]
            ]


def _descend(
    query_tree: CoverTree,
    query_nodes: np.ndarray,
    data_tree: CoverTree,
    frontier: np.ndarray,
    k: int,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand data nodes with a radius of at least ``radius``, pruning those that are not a candidate for any query.

    Returns the remaining data nodes and a mask of candidate (query node, data node) pairs. A pair is pruned if its
    score upper bound is below the lower bound on the ``k``-th best score of every query in the query node, based on the
    data centres visited so far.
    """
    query_centres = query_tree.points[query_tree.centres[query_nodes]]
    query_norms = query_tree.lengths[query_nodes, None]
    query_radii = query_tree.radii[query_nodes, None]
    top_k_lower = np.full((len(query_nodes), k), -np.inf)
    unexpanded_nodes, upper_bounds = [], []
    while len(frontier):
        scores = query_centres @ data_tree.points[data_tree.centres[frontier]].T
        margin = query_radii * data_tree.lengths[frontier]
        lower, upper = (
            scores - margin,
            scores + margin + (query_norms + query_radii) * data_tree.radii[frontier],
        )
        should_expand = (data_tree.child_counts[frontier] > 0) & (
            data_tree.radii[frontier] >= radius
        )
        # An expanded node's centre reappears in its first child, so it tightens the bound but is not carried forward.
        top_k_lower = _top_k_scores(
            np.hstack([top_k_lower, lower[:, ~should_expand]]), k
        )
        threshold = _top_k_scores(np.hstack([top_k_lower, lower[:, should_expand]]), k)[
            :, :1
        ]
        unexpanded_nodes.append(frontier[~should_expand])
        upper_bounds.append(upper[:, ~should_expand])
        frontier = data_tree.children(
            frontier[should_expand][(upper[:, should_expand] >= threshold).any(axis=0)]
        )
    is_candidate = np.hstack([upper >= threshold for upper in upper_bounds])
    keep_mask = is_candidate.any(axis=0)
    return np.concatenate(unexpanded_nodes)[keep_mask], is_candidate[:, keep_mask]


def _top_k_scores(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` largest scores in each row, with the smallest of them first."""
    return np.partition(scores, -k, axis=1)[:, -k:]

"""Index-level and answer-level skipping for an exact set similarity join, applied to the sets within one task.

See Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from tidegate.llm.arrays import (
    sizes_to_parent_indices,
    split_by_budget,
    concat_ranges,
    runs,
)

Counts = TypeVar("Counts", np.ndarray, Column)
_MAX_CELLS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold of ``part / whole``, with its filter bounds computed in integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """Create a threshold from a similarity in the range (0, 1]."""
        if not 0 < similarity <= 1:
            raise ValueError(
                f"a similarity lies above 0 and is at most 1, got {similarity}"
            )
        return cls(
            *Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def is_met(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        """Return whether two sets with the given sizes and overlap meet the threshold."""
        return overlap * (self.part + self.whole) >= self.part * (size + other_size)

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that two sets of these sizes need to meet the threshold."""
        return -(-self.part * (size + other_size) // (self.part + self.whole))

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set that can match a set of the given size."""
        return -(-self.part * size // self.whole)

    def largest_partner(self, size: np.ndarray, max_overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a set that can match with an overlap of at most ``max_overlap``."""
        return max_overlap * (self.part + self.whole) // self.part - size

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix filter length: every matching set contains at least one token of this prefix."""
        return size - self.smallest_partner(size) + 1


def probe_inverted_lists(
    list_ids: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    is_indexable: np.ndarray,
    threshold: JaccardThreshold,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate entry pairs whose sets can match, assuming the list's token is their first common token.

    Implements index-level skipping. Each entry records a set's size and the position of the list's token in that set.
    Entries are sorted by list, size and position, and those with the same list and size form a block. A probe visits
    only blocks that pass the length filter. All entries in a block need the same overlap, so the scan stops at the
    first one that fails the position filter. Every entry is a probe; those marked ``is_indexable`` are also indexed.
    """
    indexed = np.flatnonzero(
        is_indexable & threshold.is_met(sizes - positions, sizes, sizes)
    )
    block_keys = list_ids[indexed] << 32 | sizes[indexed]
    block_starts, block_sizes = runs(block_keys)
    block_keys = block_keys[block_starts]
    entry_keys = sizes_to_parent_indices(block_sizes) << 32 | positions[indexed]

    max_sizes = threshold.largest_partner(sizes, sizes - positions).clip(0, sizes)
    first_blocks = np.searchsorted(
        block_keys, list_ids << 32 | threshold.smallest_partner(sizes)
    )
    block_counts = (
        np.searchsorted(block_keys, list_ids << 32 | max_sizes, "right") - first_blocks
    ).clip(0)
    for chunk in split_by_budget(block_counts, _MAX_CELLS_PER_CHUNK):
        probes = chunk.start + sizes_to_parent_indices(block_counts[chunk])
        blocks = concat_ranges(first_blocks[chunk], block_counts[chunk])
        starts = block_starts[blocks]
        other_sizes = sizes[indexed[starts]]
        max_positions = other_sizes - threshold.least_overlap(
            sizes[probes], other_sizes
        )
        hits = (
            np.searchsorted(entry_keys, blocks << 32 | max_positions, "right") - starts
        )
        for subchunk in split_by_budget(hits, _MAX_CELLS_PER_CHUNK):
            yield np.repeat(probes[subchunk], hits[subchunk]), indexed[
                concat_ranges(starts[subchunk], hits[subchunk])
            ]


def derive_overlaps(
    left_sets: tuple[np.ndarray, np.ndarray], right_sets: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute exact pairwise overlaps between a group of similar sets, ``left_sets``, and ``right_sets``.

    Both are ``(tokens, sizes)`` tuples. Implements answer-level skipping: only the first left set is intersected with
    the right sets. The rest are derived from that result by adding their extra tokens and subtracting missing ones.
    """
    vocabulary, codes = np.unique(
        np.concatenate([left_sets[0], right_sets[0]]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left_sets[0])])
    left_count = len(left_sets[1])
    right_count = len(right_sets[1])
    left_rows = sizes_to_parent_indices(left_sets[1])
    right_rows = sizes_to_parent_indices(right_sets[1])
    in_first_set = np.zeros(len(vocabulary), bool)
    in_first_set[left_codes[: left_sets[1][0]]] = True
    overlaps = np.tile(
        np.bincount(right_rows[in_first_set[right_codes]], minlength=right_count),
        (left_count, 1),
    )

    left_frequencies = np.bincount(left_codes, minlength=len(vocabulary))
    differing_codes = np.unique(
        right_codes[left_frequencies[right_codes] % left_count > 0]
    )
    chunk_size = _MAX_CELLS_PER_CHUNK // max(left_count, right_count) + 1
    for start in range(0, len(differing_codes), chunk_size):
        tokens = differing_codes[start : start + chunk_size]
        # Map tokens outside this chunk to a trailing dummy column, which is excluded from the product.
        columns = np.full(len(vocabulary), len(tokens))
        columns[tokens] = np.arange(len(tokens))
        left_matrix, right_matrix = (
            np.zeros((count, len(tokens) + 1), np.float32)
            for count in (left_count, right_count)
        )
        left_matrix[left_rows, columns[left_codes]] = right_matrix[
            right_rows, columns[right_codes]
        ] = 1
        overlaps += (
            (left_matrix - left_matrix[0])[:, :-1] @ right_matrix[:, :-1].T
        ).astype(np.int64)
    return overlaps


def min_reachable_ids(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Label each node of a bipartite graph (rows, then columns) with the minimum id in its connected component."""
    rows, columns = np.nonzero(adjacency)
    columns = columns + len(adjacency)
    labels = ids.copy()
    while (mismatched := labels[rows] != labels[columns]).any():
        min_labels = np.minimum(labels[rows[mismatched]], labels[columns[mismatched]])
        np.minimum.at(labels, rows[mismatched], min_labels)
        np.minimum.at(labels, columns[mismatched], min_labels)
    return labels

"""Multikey quicksort of fixed-width byte strings, vectorised across all unsorted partitions.

See Bentley and Sedgewick, "Fast Algorithms for Sorting and Searching Strings" (1997). A character here is eight bytes.
"""

from __future__ import annotations

import numpy as np

from tidegate.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, concat_ranges


def to_uint64_words(strings: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to zero-padded rows of 64-bit integers with the same sort order."""
    num_rows, width = strings.shape
    padded = np.zeros((num_rows, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    return padded.view(">u8").astype(np.uint64)


def multikey_quicksort(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows, and the sorted position at which each run of equal rows starts.

    Each partition is split three ways on one character. Only rows equal to the pivot advance to the next character, so
    a common prefix is read once.
    """
    num_rows, width = words.shape
    order = np.empty(num_rows, np.int64)
    is_run_start = np.zeros(num_rows, bool)
    rows = np.arange(num_rows)
    keys = words[:, 0].copy()
    # For each active partition: its size, its offset in the output, and the index of the character being compared.
    sizes = np.array([num_rows])
    offsets = np.array([0])
    depths = np.array([0])
    while len(rows):
        starts = sizes_to_offsets(sizes)[:-1]
        pivots = np.repeat(_choose_pivots(keys, starts, sizes), sizes)
        is_less, is_greater = keys < pivots, keys > pivots
        num_less, num_greater = (
            np.add.reduceat(mask, starts, dtype=np.int32)
            for mask in (is_less, is_greater)
        )
        splits = [
            (is_less, num_less, offsets, depths),
            (
                ~(is_less | is_greater),
                sizes - num_less - num_greater,
                offsets + num_less,
                depths + 1,
            ),
            (is_greater, num_greater, offsets + sizes - num_greater, depths),
        ]
        next_partitions = []
        for split_index, (in_split, size, offset, depth) in enumerate(splits):
            indices = np.flatnonzero(in_split)
            is_active = (size > 1) & (depth < width)
            finished = np.flatnonzero(~is_active & (size > 0))
            active_mask = np.repeat(is_active, size)
            (
                order[concat_ranges(offset[finished], size[finished])],
                is_run_start[offset[finished]],
            ) = (rows[indices[~active_mask]], True)
            indices = indices[active_mask]
            size = size[is_active]
            offset = offset[is_active]
            depth = depth[is_active]
            split_rows = rows[indices]
            split_keys = (
                words[split_rows, np.repeat(depth, size)]
                if split_index == 1
                else keys[indices]
            )
            next_partitions.append((split_rows, split_keys, size, offset, depth))
        rows, keys, sizes, offsets, depths = map(np.concatenate, zip(*next_partitions))
    return order, np.flatnonzero(is_run_start)


def longest_common_prefixes(sorted_rows: np.ndarray) -> np.ndarray:
    """Return the byte length of each sorted row's longest common prefix with any other row (always a neighbour)."""
    diff = sorted_rows[1:] ^ sorted_rows[:-1]
    diff_column = (diff != 0).argmax(axis=1)
    first_diff = diff[np.arange(len(diff_column)), diff_column]
    suffix_bytes = np.searchsorted(
        np.uint64(256) ** np.arange(8, dtype=np.uint64), first_diff, "right"
    )
    prefix_lengths = np.where(
        first_diff == 0, 8 * sorted_rows.shape[1], 8 * diff_column + 8 - suffix_bytes
    )
    return np.maximum(np.append(prefix_lengths, 0), np.append(0, prefix_lengths))[
        : len(sorted_rows)
    ]


def _choose_pivots(
    keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a median-of-three pivot for each partition, using its first, its middle and a pseudo-random key."""
    random_offsets = (
        (starts + sizes + len(keys)).astype(np.uint64) * GOLDEN_RATIO_64 >> 33
    ).astype(np.int64) * sizes >> 31
    first = keys[starts]
    middle = keys[starts + sizes // 2]
    sampled = keys[starts + random_offsets]
    return np.maximum(
        np.minimum(first, middle), np.minimum(np.maximum(first, middle), sampled)
    )

"""Plan sequence packing from a histogram of piece lengths. The plan's size depends on the window, not the corpus.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many buckets. The least-squares problem has one row per bucket.
NUM_LENGTH_BUCKETS = 256
_TOLERANCE = 1e-9


class Slots(NamedTuple):
    """Slot assignment for pieces of one ``length`` with ranks ``first_rank`` to ``first_rank + count - 1``.

    Each sequence holds ``abreast`` consecutive pieces. The first piece starts at token ``position`` in the
    concatenation of all sequences, and each subsequent sequence repeats the layout.
    """

    length: int
    first_rank: int
    count: int
    abreast: int
    position: int


class _Pack(NamedTuple):
    """A layout of ``(length, count)`` pairs shared by ``repeats`` sequences, each with ``free`` unused tokens."""

    free: int
    repeats: int
    contents: tuple[tuple[int, int], ...]


def plan_slots(histogram: np.ndarray, depth: int, most_padding: int) -> list[Slots]:
    """Assign every piece a slot. ``histogram[n]`` counts the pieces of ``n`` tokens, and its last index is the window.

    Sequences that would need more than ``most_padding`` padding tokens are unpacked and their pieces concatenated.
    Only these pieces can cross a sequence boundary.
    """
    window = len(histogram) - 1
    residual = histogram.copy()
    packs = _pack_greedily(_pack_by_least_squares(residual, depth), residual)
    slots = []
    next_rank = Counter()
    unpacked_counts = Counter()
    position = 0

    def allocate_slots(length: int, count: int, per_sequence: int, start: int) -> int:
        slots.append(Slots(length, next_rank[length], count, per_sequence, start))
        next_rank[length] += count
        return start + length * per_sequence

    for pack in packs:
        if pack.free > most_padding:
            for length, per_sequence in pack.contents:
                unpacked_counts[length] += per_sequence * pack.repeats
            continue
        start = position
        for length, per_sequence in pack.contents:
            start = allocate_slots(
                length, per_sequence * pack.repeats, per_sequence, start
            )
        position += window * pack.repeats
    for length, count in sorted(unpacked_counts.items(), reverse=True):
        position = allocate_slots(length, count, count, position)
    return slots


def combinations(
    total: int, depth: int, max_part: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield the integer partitions of ``total`` into at most ``depth`` parts, as zero-padded descending tuples."""
    if depth == 1:
        yield (total,)
        return
    for first in range(
        -(-total // depth), min(total, total if max_part is None else max_part) + 1
    ):
        yield from (
            (first, *rest) for rest in combinations(total - first, depth - 1, first)
        )


def solve_repeat_counts(
    strategies: np.ndarray, bucket_counts: np.ndarray
) -> np.ndarray:
    """Solve for each strategy's repeat count by fitting ``bucket_counts`` with non-negative least squares (NNLS).

    This is the active-set method of Lawson and Hanson. It selects at most as many strategies as there are buckets, so
    rounding the counts introduces little error. Bucket 0 represents an unused slot.
    """
    scale = max(bucket_counts.max(), 1)
    target = bucket_counts[1:] / scale
    selected = np.zeros(0, int)
    repeats = np.zeros(0)
    usage = np.zeros((0, len(target)))
    for _ in range(10 * len(target)):
        gains = np.append(0, target - repeats @ usage)[strategies].sum(axis=1)
        best = gains.argmax()
        if (
            gains[best] <= _TOLERANCE
            or best in selected
            or len(selected) == len(target)
        ):
            break
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0)
        usage = np.vstack(
            [usage, np.bincount(strategies[best], minlength=len(bucket_counts))[1:]]
        )
        while (
            solution := np.linalg.solve(
                usage @ usage.T + 1e-13 * np.eye(len(usage)), usage @ target
            )
        ).min(initial=0) < 0:
            is_negative = solution < 0
            repeats += (solution - repeats) * (
                repeats[is_negative] / (repeats - solution)[is_negative]
            ).min()
            keep_mask = ~is_negative | (repeats > _TOLERANCE * 1e-3)
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            usage = usage[keep_mask]
        repeats = solution
    return np.bincount(selected, repeats * scale, len(strategies))


def _pack_by_least_squares(residual: np.ndarray, depth: int) -> list[_Pack]:
    """Apply each strategy up to its rounded repeat count while pieces remain, decrementing ``residual`` in place."""
    window = len(residual) - 1
    num_buckets = min(NUM_LENGTH_BUCKETS, window)
    bucket_by_length = -(-np.arange(window + 1) * num_buckets // window)
    lengths_by_bucket = [
        np.flatnonzero(bucket_by_length == bucket)[::-1].tolist()
        for bucket in range(num_buckets + 1)
    ]
    strategies = np.array(list(combinations(num_buckets, depth)))
    repeats = np.rint(
        solve_repeat_counts(strategies, np.bincount(bucket_by_length, residual))
    ).astype(int)

    packs = []
    for strategy in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        candidate_lengths = [
            lengths_by_bucket[bucket] for bucket in strategies[strategy] if bucket
        ]
        remaining = int(repeats[strategy])
        while remaining and (
            piece_counts := _find_longest_available(candidate_lengths, residual)
        ):
            num_sequences = min(
                remaining,
                *(
                    int(residual[length]) // count
                    for length, count in piece_counts.items()
                ),
            )
            residual[list(piece_counts)] -= num_sequences * np.array(
                list(piece_counts.values())
            )
            packs.append(
                _Pack(
                    window - sum(piece_counts.elements()),
                    num_sequences,
                    tuple(piece_counts.items()),
                )
            )
            remaining -= num_sequences
    return packs


def _find_longest_available(
    candidate_lengths: list[list[int]], residual: np.ndarray
) -> Counter | None:
    piece_counts = Counter()
    for lengths in candidate_lengths:
        length = next(
            (length for length in lengths if residual[length] > piece_counts[length]),
            None,
        )
        if length is None:
            return None
        piece_counts[length] += 1
    return piece_counts


def _pack_greedily(packs: list[_Pack], residual: np.ndarray) -> list[_Pack]:
    """Add the residual pieces using best-fit decreasing bin packing. Pieces of equal length are added in bulk."""
    window, packs = len(residual) - 1, sorted(packs)
    for length in np.flatnonzero(residual)[::-1].tolist():
        remaining = int(residual[length])
        while remaining:
            index = bisect_left(packs, length, key=attrgetter("free"))
            pack = (
                packs.pop(index) if index < len(packs) else _Pack(window, remaining, ())
            )
            per_sequence = min(pack.free // length, remaining)
            num_sequences = min(pack.repeats, remaining // per_sequence)
            insort(
                packs,
                _Pack(
                    pack.free - per_sequence * length,
                    num_sequences,
                    (*pack.contents, (length, per_sequence)),
                ),
            )
            if pack.contents and num_sequences < pack.repeats:
                insort(packs, pack._replace(repeats=pack.repeats - num_sequences))
            remaining -= num_sequences * per_sequence
    return packs

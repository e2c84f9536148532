"""Compact suffix encoding for cheap shuffles, and duplicate detection within a bucket of suffixes.

Only the first ``length`` bytes of a suffix, its window, are compared. Each window is anchored at the start of its
minimizer, the substring of ``PREFIX_BYTES`` bytes with the smallest hash. This depends only on the window's content, so
equal windows have equal minimizers. Adjacent windows usually share an anchor and are shuffled as one record: the suffix
at the anchor, whose prefix is the minimizer, plus the preceding bytes those windows need. For 50-byte windows this gives
about one record per 18 windows, and every window is covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidegate.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    sizes_to_parent_indices,
    split_by_budget,
    concat_ranges,
    runs,
)
from tidegate.llm.multikey_sort import (
    to_uint64_words,
    longest_common_prefixes,
    multikey_quicksort,
)
from tidegate.llm.texts import Texts

PREFIX_BYTES = 16
PREFIX_DTYPE = np.dtype(f"S{PREFIX_BYTES}")
MAX_WINDOW_LENGTH = 1024
# A record covers the byte range ``[anchor - before, anchor + after)`` of its document.
LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("variant", "i8"),
        ("anchor", "i4"),
        ("before", "i2"),
        ("after", "i2"),
    ]
)
# Compute anchors in segments small enough for the working arrays to stay in the CPU cache.
_SEGMENT_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _SEGMENT_SIZE - 1)
_WINDOWS_PER_SORT = 200_000


class Records(NamedTuple):
    """A batch of suffix records, stored as locations (``places``) and bytes (``contexts``).

    Each context is a row with the anchor in a fixed column, zero-padded outside the record.
    """

    places: np.ndarray
    contexts: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Records:
        """Return the records selected by ``rows``."""
        return Records(self.places[rows], self.contexts[rows])

    @classmethod
    def concatenate(cls, batches: list[Records]) -> Records:
        """Concatenate one or more batches of records."""
        return cls(*map(np.concatenate, zip(*batches)))


@dataclass(frozen=True)
class Windows:
    """Record layout and operations for sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self) -> None:
        if not PREFIX_BYTES < self.length <= MAX_WINDOW_LENGTH:
            raise ValueError(
                f"a repeat has {PREFIX_BYTES + 1} to {MAX_WINDOW_LENGTH} bytes at least, not {self.length}"
            )

    @property
    def reach(self) -> int:
        """The maximum number of bytes before the anchor, which is also the anchor's column index in a context."""
        return self.length - PREFIX_BYTES

    @property
    def per_record(self) -> float:
        """The expected number of windows per record."""
        return self.reach / 2 + 1

    def records(
        self, texts: Texts, doc_ids: np.ndarray, variants: np.ndarray
    ) -> Iterator[Records]:
        """Yield bounded-size batches of records that cover every window of every text exactly once."""
        padding = np.zeros(self.length, np.uint8)
        contexts = sliding_window_view(
            np.concatenate([padding, texts.data, padding]), self.reach + self.length
        )
        crosses_text_end = np.zeros(len(texts.data), bool)
        tail_sizes = np.minimum(texts.sizes, self.length - 1)
        crosses_text_end[concat_ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = (
            True
        )
        for segment_start in range(0, len(texts.data) - self.length + 1, _SEGMENT_SIZE):
            anchors = self._anchors(
                texts.data[
                    segment_start : segment_start + _SEGMENT_SIZE + self.length - 1
                ]
            )
            anchors[crosses_text_end[segment_start : segment_start + len(anchors)]] = -1
            run_starts, run_lengths = runs(anchors)
            is_valid = anchors[run_starts] >= 0
            run_starts = run_starts[is_valid]
            run_lengths = run_lengths[is_valid]
            anchor_pos = segment_start + anchors[run_starts]
            before = anchors[run_starts] - run_starts
            after = run_lengths - 1 + self.length - before
            doc_idx = np.searchsorted(texts.offsets, anchor_pos, "right") - 1
            locations = np.empty(len(anchor_pos), LOCATION_DTYPE)
            for name, values in zip(
                LOCATION_DTYPE.names,
                (
                    doc_ids[doc_idx],
                    variants[doc_idx],
                    anchor_pos - texts.offsets[doc_idx],
                    before,
                    after,
                ),
            ):
                locations[name] = values
            context_mask = (
                self._from_column[self.reach - before]
                ^ self._from_column[self.reach + after]
            )
            yield Records(locations, contexts[anchor_pos + PREFIX_BYTES] & context_mask)

    def leads(self, records: Records) -> np.ndarray:
        """Return each record's prefix: the ``PREFIX_BYTES`` bytes starting at its anchor."""
        return (
            np.ascontiguousarray(records.contexts[:, self.reach : self.length])
            .view(PREFIX_DTYPE)
            .ravel()
        )

    def counts(self, records: Records) -> np.ndarray:
        """Return the number of windows in each record."""
        return (
            records.places["before"].astype(int)
            + records.places["after"]
            - self.length
            + 1
        )

    def unfold(self, records: Records) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's record index and shift (the number of bytes from the window start to the anchor)."""
        counts = self.counts(records)
        return sizes_to_parent_indices(counts), concat_ranges(
            self.length - records.places["after"].astype(int), counts
        )

    def contents(
        self, records: Records, rows: np.ndarray, shifts: np.ndarray
    ) -> np.ndarray:
        """Return the bytes of the windows identified by ``rows`` and ``shifts``, as produced by :meth:`unfold`."""
        return sliding_window_view(records.contexts, self.length, axis=1)[
            rows, self.reach - shifts
        ]

    def repeated_parts(
        self, records: Records
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each record's duplicate byte counts before and after the anchor, and its duplicate window count.

        A window is a duplicate if it also occurs in a record with a smaller ``doc_id``. All windows of a record contain
        its anchor, so the duplicates form a single span. If there are none, both byte counts are 0. The window count
        is returned separately because a span may also cover non-duplicate windows that lie between duplicates.
        """
        locations = records.places
        suffixes = to_uint64_words(records.contexts[:, self.reach :])
        extents = locations["before"].astype(np.uint64) << 16 | locations[
            "after"
        ].astype(np.uint64)
        order, group_starts = multikey_quicksort(
            np.column_stack([suffixes, self._backwards(records), extents])
        )
        group_ids = np.empty(len(order), int)
        group_ids[order] = sizes_to_parent_indices(
            np.diff(group_starts, append=len(order))
        )
        min_doc_ids = np.minimum.reduceat(locations["doc_id"][order], group_starts)

        # The sort resolves identical records. Distinct records share a window only if they match over its full length.
        candidates = self._may_overlap(records, order[group_starts], suffixes)
        partial_matches = np.zeros((3, len(group_starts)), int)
        partial_matches[:, candidates] = self._compare_windows(
            records.take(order[group_starts[candidates]]), min_doc_ids[candidates]
        )
        is_duplicate = locations["doc_id"] > min_doc_ids[group_ids]
        full_matches = locations["before"], locations["after"], self.counts(records)
        return tuple(
            np.where(is_duplicate, full, partial[group_ids])
            for full, partial in zip(full_matches, partial_matches)
        )

    def _may_overlap(
        self, records: Records, sorted_rows: np.ndarray, suffixes: np.ndarray
    ) -> np.ndarray:
        """Return the positions in ``sorted_rows`` of the distinct records that may share a window with another.

        A record qualifies if its forward and backward longest common prefixes (LCPs) total at least one window length.
        """
        forward_lcp = longest_common_prefixes(suffixes[sorted_rows])
        prefix_matches = np.flatnonzero(forward_lcp >= PREFIX_BYTES)
        rows = sorted_rows[prefix_matches]
        backward_keys = np.column_stack(
            [suffixes[rows, : PREFIX_BYTES // 8], self._backwards(records.take(rows))]
        )
        order, _ = multikey_quicksort(backward_keys)
        backward_lcp = longest_common_prefixes(backward_keys[order]) - PREFIX_BYTES
        return prefix_matches[order][
            forward_lcp[prefix_matches[order]] + backward_lcp >= self.length
        ]

    def _compare_windows(
        self, records: Records, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find duplicates by sorting individual windows, batched by shift since equal windows have equal shifts."""
        before, after, duplicate_counts = np.zeros((3, len(doc_ids)), int)
        all_shifts = np.arange(self.reach + 1)[:, None]
        has_window = (all_shifts <= records.places["before"]) & (
            all_shifts >= self.length - records.places["after"]
        )
        for shift_slice in split_by_budget(has_window.sum(axis=1), _WINDOWS_PER_SORT):
            shifts, rows = np.nonzero(has_window[shift_slice])
            shifts += shift_slice.start
            order, group_starts = multikey_quicksort(
                to_uint64_words(self.contents(records, rows, shifts))
            )
            window_doc_ids = doc_ids[rows[order]]
            duplicates = order[
                window_doc_ids
                > np.repeat(
                    np.minimum.reduceat(window_doc_ids, group_starts),
                    np.diff(group_starts, append=len(window_doc_ids)),
                )
            ]
            np.maximum.at(before, rows[duplicates], shifts[duplicates])
            np.maximum.at(after, rows[duplicates], self.length - shifts[duplicates])
            duplicate_counts += np.bincount(
                rows[duplicates], minlength=len(duplicate_counts)
            )
        return before, after, duplicate_counts

    def _backwards(self, records: Records) -> np.ndarray:
        return to_uint64_words(records.contexts[:, self.reach - 1 :: -1])

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute each window's anchor as a sliding minimum over hashes with their position packed into the low bits."""
        half_hashes = sliding_uint64(data)[:-7] * GOLDEN_RATIO_64
        min_hashes = (
            (half_hashes[:-8] >> 29) + half_hashes[8:]
        ) * GOLDEN_RATIO_64 & ~_POSITION_MASK
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        width = 1
        while step := min(width, self.reach + 1 - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        return (min_hashes & _POSITION_MASK).view(np.int64)

    @cached_property
    def _from_column(self) -> np.ndarray:
        """A table of byte masks in which row ``n`` selects context columns ``n`` and above."""
        width = self.reach + self.length
        return np.triu(np.full((width + 1, width), 0xFF, np.uint8))

"""Compute 64-bit hashes of the words and word shingles in full texts."""

from __future__ import annotations

import numpy as np

from tidegate.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from tidegate.llm.characters import look_up
from tidegate.llm.texts import Texts

WHITE_SPACE = b" \t\n\v\f\r"
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(
    texts: Texts, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on separator bytes and lowercase A-Z. Return the word hashes and the word count per text."""
    is_word_byte = look_up(~np.isin(np.arange(256), list(separators)), texts.data).view(
        bool
    )
    starts = np.flatnonzero(is_word_byte & ~texts.before(is_word_byte, False))
    sizes = (
        np.flatnonzero(is_word_byte & ~texts.after(is_word_byte, False)) + 1 - starts
    )
    chunks = sliding_uint64(look_up(_LOWER_CASE, texts.data))
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)

    long_words = np.flatnonzero(sizes > 8)
    tail_chunk_counts = (sizes[long_words] - 1) // 8
    word_indices = np.repeat(long_words, tail_chunk_counts)
    offsets = 8 * concat_ranges(1, tail_chunk_counts)
    tail_chunks = (
        chunks[starts[word_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
    )
    np.add.at(
        hashes, word_indices, mix64(mix64(tail_chunks) + offsets.astype(np.uint64))
    )
    return mix64(hashes), np.diff(np.searchsorted(starts, texts.offsets))


def build_shingle_sets(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of ``width``-word shingles, sorted and deduplicated per text, and the count per text.

    A text with fewer than ``width`` words yields a single shingle of all its words; a text with no words yields none.
    """
    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    padded_offsets = sizes_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    rolling_hashes = padded[:-width]
    for shift in range(1, width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64 + padded[shift : shift - width]
        )
    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], sizes)])
    offsets = sizes_to_offsets(sizes)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    return shingles[is_first_occurrence], np.diff(
        sizes_to_offsets(is_first_occurrence)[offsets]
    )

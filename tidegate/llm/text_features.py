"""Language-agnostic numeric features that describe the structure of a text."""

from __future__ import annotations

import string

import numpy as np

from tidegate.llm import characters
from tidegate.llm.arrays import sizes_to_parent_indices
from tidegate.llm.shingles import build_shingle_sets, hash_words
from tidegate.llm.texts import Texts

_TRACKED_CHARS = string.punctuation + "\n\t"
_RATIO_FEATURES = [
    *(
        "letters",
        "capitals",
        "numbers",
        "marks",
        "spaces",
        "other punctuation",
        "other symbols",
    ),
    *(f"sign {char!r}" for char in _TRACKED_CHARS),
    *(
        "signs outside prose",
        "doubled characters",
        "doubled words",
        "repeated word triples",
        "repeated lines",
    ),
]
FEATURE_NAMES = [
    *_RATIO_FEATURES,
    *(f"root of {name}" for name in _RATIO_FEATURES),
    "log words",
    "log word length",
    "log line length",
]
_PROSE_CHARS = ".,'\"-:;?()\n"
_NON_PROSE_CHARS = [char for char in _TRACKED_CHARS if char not in _PROSE_CHARS]
_NON_PROSE_COLUMNS = [
    characters.SYMBOL,
    *(_RATIO_FEATURES.index(f"sign {char!r}") for char in _NON_PROSE_CHARS),
]
# Tracked characters get their own columns and other bytes are counted by character class. The last column collects
# UTF-8 continuation bytes.
_COLUMN_COUNT = characters.CLASS_COUNT + len(_TRACKED_CHARS) + 1
_BYTE_TO_COLUMN = np.zeros(256, np.uint8)
_BYTE_TO_COLUMN[list(_TRACKED_CHARS.encode())] = characters.CLASS_COUNT + np.arange(
    len(_TRACKED_CHARS)
)
_BYTE_TO_COLUMN[0x80:0xC0] = _COLUMN_COUNT - 1


def extract_features(texts: Texts) -> np.ndarray:
    """Return one feature vector per text, in ``FEATURE_NAMES`` order. Empty texts get all zeros."""
    bin_indices = sizes_to_parent_indices(texts.sizes)
    repeated_byte_counts = np.bincount(
        bin_indices[texts.data == texts.before(texts.data, 0xFF)], minlength=len(texts)
    )
    bin_indices *= _COLUMN_COUNT
    bin_indices += np.maximum(
        characters.classify_bytes(texts.data),
        characters.look_up(_BYTE_TO_COLUMN, texts.data),
    )
    char_counts = np.bincount(
        bin_indices, minlength=len(texts) * _COLUMN_COUNT
    ).reshape(len(texts), _COLUMN_COUNT)[:, :-1]
    text_lengths = char_counts.sum(axis=1)

    word_hashes, word_counts = hash_words(texts)
    line_hashes, line_counts = hash_words(texts, b"\n")
    text_indices = sizes_to_parent_indices(word_counts)
    is_repeated_word = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigram_counts = np.maximum(word_counts - 2, np.minimum(word_counts, 1))
    ratios = np.column_stack(
        [
            _safe_divide(char_counts, text_lengths[:, None]),
            _safe_divide(char_counts[:, _NON_PROSE_COLUMNS].sum(axis=1), text_lengths),
            _safe_divide(repeated_byte_counts, texts.sizes),
            _safe_divide(
                np.bincount(text_indices[1:][is_repeated_word], minlength=len(texts)),
                word_counts,
            ),
            _safe_divide(
                trigram_counts - build_shingle_sets(word_hashes, word_counts, 3)[1],
                trigram_counts,
            ),
            _safe_divide(
                line_counts - build_shingle_sets(line_hashes, line_counts, 1)[1],
                line_counts,
            ),
        ]
    )
    size_features = np.column_stack(
        [
            word_counts,
            _safe_divide(text_lengths, word_counts),
            _safe_divide(text_lengths, line_counts),
        ]
    )
    return np.hstack([ratios, np.sqrt(ratios), np.log1p(size_features)])


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)

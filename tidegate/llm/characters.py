"""Map each byte of UTF-8 text to its Unicode character class using a lookup table."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

CLASS_COUNT = 7
LETTER, CAPITAL, NUMBER, MARK, SPACE, PUNCTUATION, SYMBOL = range(CLASS_COUNT)

_BY_MAJOR_CATEGORY = {"L": LETTER, "N": NUMBER, "M": MARK, "Z": SPACE, "P": PUNCTUATION}
# Control characters with the Unicode White_Space property.
_SPACE_CONTROLS = "0009-000D 0085"
# Letters and numbers added in Unicode 16, which current tokenizers support but Python 3.13 does not.
_NEW_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0
"""
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
# Unicode planes from this code point onward contain no letters, numbers, whitespace or punctuation.
_NON_LETTER_PLANES_START = 0x40000


def look_up(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return ``table[codes]`` for byte codes without upcasting them to 64-bit indices."""
    return np.frombuffer(
        bytearray(codes.data).translate(
            bytes(table.astype(np.uint8)).ljust(256, b"\0")
        ),
        np.uint8,
    )


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of the code point each byte belongs to. The input must be valid UTF-8."""
    table = _build_class_table()
    classes = look_up(table[:128], data)
    lead_indices = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_indices[widths == width]
        code_points = (data[starts] & (0x7F >> width)).astype(np.int64)
        for offset in range(1, width):
            code_points = code_points << 6 | data[starts + offset] & 0x3F
        classes[starts[:, None] + np.arange(width)] = table[code_points][:, None]
    return classes


@cache
def _build_class_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    categories = map(unicodedata.category, map(chr, range(_NON_LETTER_PLANES_START)))
    table[:_NON_LETTER_PLANES_START] = [
        CAPITAL if category == "Lu" else _BY_MAJOR_CATEGORY.get(category[0], SYMBOL)
        for category in categories
    ]
    for char_class, hex_ranges in (
        (SPACE, _SPACE_CONTROLS),
        (LETTER, _NEW_LETTERS),
        (NUMBER, _NEW_NUMBERS),
    ):
        for first, _, last in (
            hex_range.partition("-") for hex_range in hex_ranges.split()
        ):
            table[int(first, 16) : int(last or first, 16) + 1] = char_class
    return table

r"""Pre-tokenisation for byte-level BPE, without a regular expression.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Each byte
is mapped to a symbol using its code point's class and a short lookahead. Each symbol defines a transition function of
an eight-state automaton. Composition is associative, so the state at every byte is computed by a prefix scan of
logarithmic depth, in which each step is one vectorised table lookup.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

from tidegate.llm import characters
from tidegate.llm.characters import look_up
from tidegate.llm.texts import Texts

# Input symbols. The first four also serve as the state for being inside a run of that symbol.
(
    _LETTER,
    _NUMBER,
    _OTHER,
    _SPACE,
    _LEADING_BLANK,
    _LAST_SPACE,
    _SHORT_CLITIC,
    _LONG_CLITIC,
) = range(8)
# The remaining states. After a contraction's apostrophe, the pre-token still has one or two letters to consume.
_FRESH, _AFTER_BLANK, _OWES_ONE, _OWES_TWO = range(4, 8)
_ALPHABET_SIZE = 8

_SYMBOL_BY_CLASS = np.full(characters.CLASS_COUNT, _OTHER)
_SYMBOL_BY_CLASS[[characters.LETTER, characters.CAPITAL]] = _LETTER
_SYMBOL_BY_CLASS[characters.NUMBER] = _NUMBER
_SYMBOL_BY_CLASS[characters.SPACE] = _SPACE
# Contraction suffixes that form a pre-token with the preceding apostrophe.
_SHORT_CONTRACTIONS = list(b"stmd")
_LONG_CONTRACTIONS = [int.from_bytes(suffix) for suffix in (b"re", b"ve", b"ll")]


class _Automaton(NamedTuple):
    """Automaton lookup tables. Symbol ``s`` has transition function id ``s``, or ``8 + s`` at a text's first byte."""

    composed: np.ndarray
    state_reached: np.ndarray
    begins_slice: np.ndarray


def find_pretoken_starts(texts: Texts) -> np.ndarray:
    """Return the start offset of each pre-token in ``texts.data``. The pre-tokens cover every byte."""
    automaton = _build_automaton()
    symbols = _to_symbols(texts)
    function_ids = symbols.copy()
    function_ids[texts.first_bytes] += _ALPHABET_SIZE
    states = look_up(
        automaton.state_reached, _prefix_scan(function_ids, automaton.composed)
    )
    return np.flatnonzero(
        look_up(
            automaton.begins_slice,
            texts.before(states, _FRESH) * _ALPHABET_SIZE + symbols,
        ).view(bool)
    )


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the symbol starts a pre-token."""
    if state in (_OWES_ONE, _OWES_TWO) and symbol == _LETTER:
        return (_OWES_ONE if state == _OWES_TWO else _FRESH), False
    if symbol in (_SHORT_CLITIC, _LONG_CLITIC):
        if state in (_OTHER, _AFTER_BLANK):
            return _OTHER, False
        return (_OWES_ONE if symbol == _SHORT_CLITIC else _OWES_TWO), True
    if symbol in (_LEADING_BLANK, _LAST_SPACE):
        return (_AFTER_BLANK if symbol == _LEADING_BLANK else _SPACE), True
    return symbol, state not in (symbol, _AFTER_BLANK)


def _to_symbols(texts: Texts) -> np.ndarray:
    data = texts.data
    symbols = look_up(_SYMBOL_BY_CLASS, characters.classify_bytes(data))

    # Split the last whitespace character before a word from its run. It may be up to three bytes long.
    is_space = symbols == _SPACE
    last_spaces = np.flatnonzero(is_space & ~texts.after(is_space, True))
    for _ in range(2):
        last_spaces -= characters.is_continuation(data[last_spaces])
    symbols[last_spaces] = np.where(
        data[last_spaces] == ord(" "), _LEADING_BLANK, _LAST_SPACE
    )

    apostrophes = np.flatnonzero(data == ord("'"))
    remaining_bytes = (
        texts.offsets[np.searchsorted(texts.offsets, apostrophes, "right")]
        - apostrophes
    )
    first_byte, second_byte = (
        np.where(
            remaining_bytes > step, data.take(apostrophes + step, mode="clip"), 0
        ).astype(int)
        for step in (1, 2)
    )
    symbols[apostrophes[np.isin(first_byte, _SHORT_CONTRACTIONS)]] = _SHORT_CLITIC
    symbols[apostrophes[np.isin(first_byte << 8 | second_byte, _LONG_CONTRACTIONS)]] = (
        _LONG_CLITIC
    )
    return symbols


def _prefix_scan(function_ids: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compute the composition of every prefix: compose adjacent pairs, recurse, then fill in the even positions."""
    if len(function_ids) < 2:
        return function_ids
    even_length = len(function_ids) // 2 * 2
    prefixes = function_ids.copy()
    # Two adjacent bytes viewed as a uint16 index directly into the composition table.
    prefixes[1::2] = _prefix_scan(
        composition_table.take(function_ids[:even_length].view("<u2")),
        composition_table,
    )
    prefixes[2::2] = composition_table.take(
        prefixes[1 : 1 + (len(function_ids) - 1) // 2 * 2].view("<u2")
    )
    return prefixes


@cache
def _build_automaton() -> _Automaton:
    base_functions = [
        tuple(_transition(state, symbol)[0] for state in range(_ALPHABET_SIZE))
        for symbol in range(_ALPHABET_SIZE)
    ]
    functions = base_functions + [
        (function[_FRESH],) * _ALPHABET_SIZE for function in base_functions
    ]
    for inner in functions:
        functions += sorted(
            {tuple(outer[state] for state in inner) for outer in base_functions}
            - set(functions)
        )
    function_to_id = {function: index for index, function in enumerate(functions)}
    composition_table = np.zeros((256, 256), np.uint8)
    for row, outer in enumerate(functions):
        composition_table[row, : len(functions)] = [
            function_to_id[tuple(outer[state] for state in inner)]
            for inner in functions
        ]
    starts_pretoken = [
        _transition(state, symbol)[1]
        for state in range(_ALPHABET_SIZE)
        for symbol in range(_ALPHABET_SIZE)
    ]
    return _Automaton(
        composition_table.ravel(),
        np.array(functions)[:, _FRESH],
        np.array(starts_pretoken),
    )

"""Grammar for detecting toxic clauses: five transducers over token classes, composed into one state machine.

The insult and threat transducers tag attack tokens. The target, negation and reported-speech transducers read those
tags. Each transducer emits its weights on the arc that ends the clause, so a clause is scored as a whole.
"""

from __future__ import annotations

from enum import IntEnum, IntFlag, auto
from functools import cache, reduce

from tidegate.llm.transducers import Arc, Machine, Transducer


class TokenClass(IntEnum):
    """The class of a word or punctuation token. ``QUOTE`` and all later members end a clause."""

    OTHER = 0
    INSULT = auto()
    RUDE = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    PAUSE = auto()
    QUOTE = auto()
    STOP = auto()
    LINE_END = auto()


class Finding(IntFlag):
    """Weighted features detected in a clause. ``SUSTAINED`` marks abuse that follows earlier abuse in the same text."""

    INSULT = auto()
    RUDE = auto()
    PILED_ON = auto()
    THREAT = auto()
    TARGETED = auto()
    MENACING = auto()
    NEGATED = auto()
    REPORTED = auto()
    SUSTAINED = auto()


# Offset added to a token's class to tag it as an attack.
_ATTACK = 16
# Number of tokens for which an intent or negation stays in scope.
_SCOPE = 4
_NO_ATTACK, _ALL_EXCUSED, _UNEXCUSED = range(3)


@cache
def clause_machine() -> Machine:
    """Compile the composed grammar over :class:`TokenClass` values. ``LINE_END`` resets it to the initial state."""
    cascade = [
        Transducer(0, _insult_transition),
        Transducer((0, False, False), _threat_transition),
        Transducer((False, 0), _target_transition),
        Transducer((0, _NO_ATTACK), _negation_transition),
        Transducer((False, False, _NO_ATTACK), _reported_speech_transition),
    ]
    return reduce(Transducer.then, cascade).compile(
        [token_class.value for token_class in TokenClass]
    )


def _is_clause_end(symbol: int) -> bool:
    return TokenClass.QUOTE <= symbol < _ATTACK


def _insult_transition(found: int, symbol: int) -> Arc:
    """Tag insulting and rude tokens as attacks. Score the clause by the most severe, adding ``PILED_ON`` for several."""
    if _is_clause_end(symbol):
        return Arc(0, symbol, found)
    if symbol not in (TokenClass.INSULT, TokenClass.RUDE):
        return Arc(found, symbol)
    severity = (
        Finding.INSULT
        if symbol == TokenClass.INSULT or found & Finding.INSULT
        else Finding.RUDE
    )
    return Arc(
        int(severity | Finding.PILED_ON if found else severity), symbol + _ATTACK
    )


def _threat_transition(state: tuple[int, bool, bool], symbol: int) -> Arc:
    """Tag an attack when violence closely follows intent ("will hurt") or directly precedes a target ("kill yourself")."""
    intent_scope, after_violence, found = state
    if _is_clause_end(symbol):
        return Arc((0, False, False), symbol, Finding.THREAT * found)
    if (symbol == TokenClass.VIOLENCE and intent_scope) or (
        symbol == TokenClass.TARGET and after_violence
    ):
        return Arc((0, False, True), symbol + _ATTACK)
    return Arc(
        (
            _update_scope(intent_scope, symbol, TokenClass.INTENT),
            symbol == TokenClass.VIOLENCE,
            found,
        ),
        symbol,
    )


def _target_transition(state: tuple[bool, int], symbol: int) -> Arc:
    """Flag abuse as ``TARGETED`` and threats as ``MENACING`` when the clause addresses someone.

    The two are weighted separately so that labels covering only abuse cannot make threats look harmless.
    """
    has_target, found = state
    if _is_clause_end(symbol):
        return Arc((False, 0), symbol, found * has_target)
    if symbol >= _ATTACK:
        found |= (
            Finding.TARGETED
            if symbol - _ATTACK in (TokenClass.INSULT, TokenClass.RUDE)
            else Finding.MENACING
        )
    return Arc(
        (has_target or symbol % _ATTACK == TokenClass.TARGET, int(found)), symbol
    )


def _negation_transition(state: tuple[int, int], symbol: int) -> Arc:
    """Flag a clause as ``NEGATED`` if every attack is within the scope of a negation. A pause ends the scope."""
    scope, attack_state = state
    if _is_clause_end(symbol):
        return Arc(
            (0, _NO_ATTACK), symbol, Finding.NEGATED * (attack_state == _ALL_EXCUSED)
        )
    return Arc(
        (
            _update_scope(scope, symbol, TokenClass.NEGATION),
            _update_attack_state(attack_state, symbol, scope > 0),
        ),
        symbol,
    )


def _reported_speech_transition(state: tuple[bool, bool, int], symbol: int) -> Arc:
    """Flag a clause as ``REPORTED`` if every attack follows a reporting verb or is inside quotation marks."""
    in_quotes, after_reporting_verb, attack_state = state
    if _is_clause_end(symbol):
        next_in_quotes = symbol != TokenClass.LINE_END and in_quotes != (
            symbol == TokenClass.QUOTE
        )
        return Arc(
            (next_in_quotes, False, _NO_ATTACK),
            symbol,
            Finding.REPORTED * (attack_state == _ALL_EXCUSED),
        )
    return Arc(
        (
            in_quotes,
            after_reporting_verb or symbol == TokenClass.REPORT,
            _update_attack_state(
                attack_state, symbol, in_quotes or after_reporting_verb
            ),
        ),
        symbol,
    )


def _update_scope(remaining: int, symbol: int, trigger: TokenClass) -> int:
    if symbol == trigger:
        return _SCOPE
    return 0 if symbol == TokenClass.PAUSE else max(remaining - 1, 0)


def _update_attack_state(attack_state: int, symbol: int, is_excused: bool) -> int:
    return (
        attack_state
        if symbol < _ATTACK
        else max(attack_state, _ALL_EXCUSED if is_excused else _UNEXCUSED)
    )

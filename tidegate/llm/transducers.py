"""Compose weighted sequential transducers and compile them into transition tables.

Each arc carries a bitmask of weight labels, and a path's weight is the sum of the values of the labels on its arcs.
Composition therefore takes the union of the joined arcs' labels, and the values can be learned later without
rebuilding the state machine.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition's next state, output symbol and weight bitmask."""

    state: Hashable
    output: int
    weights: int = 0


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with one arc for every state and symbol."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose this transducer with ``other``, which consumes its output."""

        def compose_arc(state: tuple[Hashable, Hashable], symbol: int) -> Arc:
            first = self.arc(state[0], symbol)
            second = other.arc(state[1], first.output)
            return Arc(
                (first.state, second.state),
                second.output,
                first.weights | second.weights,
            )

        return Transducer((self.start, other.start), compose_arc)

    def compile(self, alphabet: Sequence[int]) -> Machine:
        """Build the transition table for all states reachable over ``alphabet``."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in alphabet]
            for arc in arcs:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            table.append([(state_ids[arc.state], int(arc.weights)) for arc in arcs])
        return Machine(table)


class Machine(NamedTuple):
    """A transition table from state and alphabet index to next state and weights. The initial state is 0."""

    table: list[list[tuple[int, int]]]

    def run(self, symbols: Sequence[int]) -> list[tuple[int, int]]:
        """Consume ``symbols`` and return the input position and weight bitmask of each weighted arc taken."""
        table, state, weighted_arcs = self.table, 0, []
        for position, symbol in enumerate(symbols):
            state, weights = table[state][symbol]
            if weights:
                weighted_arcs.append((position, weights))
        return weighted_arcs

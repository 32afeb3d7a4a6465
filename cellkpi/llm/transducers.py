"""Deterministic weighted finite-state transducers over a small alphabet, and their composition."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """``arcs[state][symbol]`` holds (next state, output symbol, weight). The initial state is 0."""

    arcs: list[list[Arc]]

    @classmethod
    def of(
        cls,
        transition: Callable[[Hashable, int], Arc],
        start: Hashable,
        alphabet: Iterable[int],
    ) -> "Transducer":
        """Build a transducer by tabulating ``transition`` over the states reachable from ``start``."""
        alphabet = list(alphabet)
        states, state_ids, arcs = [start], {start: 0}, []
        while len(arcs) < len(states):
            outgoing = [transition(states[len(arcs)], symbol) for symbol in alphabet]
            for state, _, _ in outgoing:
                if state not in state_ids:
                    state_ids[state] = len(states)
                    states.append(state)
            arcs.append(
                [
                    (state_ids[state], int(out), weight)
                    for state, out, weight in outgoing
                ]
            )
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other`` and multiplies the weights."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            first_state, intermediate_symbol, first_weight = self.arcs[states[0]][
                symbol
            ]
            second_state, output_symbol, second_weight = other.arcs[states[1]][
                intermediate_symbol
            ]
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return Transducer.of(transition, (0, 0), range(len(self.arcs[0])))

"""Weighted finite-state transducers that emit one output symbol per input symbol. Weights are summed along a path."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

# (output symbol, weight, next state)
Arc = tuple[Hashable, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer states and start state 0. ``arcs[state]`` maps input symbols to outgoing arcs."""

    alphabet: Sequence[Hashable]
    arcs: Sequence[Mapping[Hashable, Sequence[Arc]]]
    finals: frozenset[int]

    @classmethod
    def from_rule(
        cls,
        alphabet: Sequence[Hashable],
        start: Hashable,
        rule: Callable[[Hashable, Hashable], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer from the states reachable from ``start`` via ``rule(state, symbol)``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            outgoing = defaultdict(list)
            for symbol in alphabet:
                for output, weight, next_state in rule(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    outgoing[symbol].append((output, weight, state_ids[next_state]))
            arcs.append(dict(outgoing))
        return cls(
            alphabet,
            arcs,
            frozenset(state_ids[state] for state in states if is_final(state)),
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def compose_arcs(state: tuple[int, int], symbol: Hashable) -> Iterable[Arc]:
            for intermediate, weight, next_state in self.arcs[state[0]].get(symbol, ()):
                for output, other_weight, other_next_state in other.arcs[state[1]].get(
                    intermediate, ()
                ):
                    yield output, weight + other_weight, (next_state, other_next_state)

        def is_final(state: tuple[int, int]) -> bool:
            return state[0] in self.finals and state[1] in other.finals

        return self.from_rule(self.alphabet, (0, 0), compose_arcs, is_final)

    def best_weight(self, symbols: Iterable[Hashable]) -> float | None:
        """Return the maximum weight of any path that accepts ``symbols``, or None if no path does."""
        scores = {0: 0.0}
        for symbol in symbols:
            next_scores: dict[int, float] = {}
            for state, score in scores.items():
                for _, weight, next_state in self.arcs[state].get(symbol, ()):
                    next_scores[next_state] = max(
                        score + weight, next_scores.get(next_state, score + weight)
                    )
            scores = next_scores
        return max(
            (weight for state, weight in scores.items() if state in self.finals),
            default=None,
        )

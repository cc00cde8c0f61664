"""Deterministic weighted transducers with one input and one output symbol per transition."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

# (next state, output symbol, weight)
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A start state and a transition function. Arc weights are summed along a path."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this transducer's output into ``other``."""

        def step(state: tuple, symbol: int) -> Arc:
            next_state, intermediate, weight = self.step(state[0], symbol)
            other_next_state, output, other_weight = other.step(state[1], intermediate)
            return (next_state, other_next_state), output, weight + other_weight

        return Transducer((self.start, other.start), step)

    def tabulate(self, alphabet: Sequence[int]) -> "ArcTable":
        """Build the transition table of all reachable states. ``alphabet`` must be 0, 1, 2, ..."""
        state_ids = {self.start: 0}
        states = [self.start]
        targets = []
        weights = []
        for state in states:
            arcs = [self.step(state, symbol) for symbol in alphabet]
            for target, _, _ in arcs:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            targets.append([state_ids[target] for target, _, _ in arcs])
            weights.append([weight for _, _, weight in arcs])
        return ArcTable(targets, np.array(weights, float))


@dataclass(frozen=True)
class ArcTable:
    """Next states and weights, indexed by state and symbol. State 0 is the start state."""

    targets: list[list[int]]
    weights: np.ndarray

    def weigh(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of each arc traversed while consuming ``symbols``."""
        targets = self.targets
        path = accumulate(
            symbols.tolist(), lambda state, symbol: targets[state][symbol], initial=0
        )
        return self.weights[np.fromiter(path, np.int64, len(symbols)), symbols]

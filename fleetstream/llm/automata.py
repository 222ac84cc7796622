"""Probabilistic automata inferred from examples by merging the states of a prefix tree.

Every example is a path from the root, and each state counts how often examples passed, went on with
each symbol, or ended there. Two states whose frequencies agree within a statistical bound, and
whose followers do too, are merged, which closes loops and carries the format over to unseen strings.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

#: Chance of keeping two states apart that follow the same distribution.
SIGNIFICANCE = 0.05


class Automaton:
    """States numbered from 0, the start. ``passed`` and ``ended`` count the examples at each."""

    def __init__(self, examples: Iterable[str], symbols: int):
        self.symbols = symbols
        self.passed: list[int] = [0]
        self.ended: list[int] = [0]
        self.follow: list[dict[str, int]] = [{}]
        self.taken: list[Counter] = [Counter()]
        for example in sorted(examples):
            self._add(example)
        self._merge_states()

    def _add(self, example: str) -> None:
        state = 0
        for symbol in example:
            self.passed[state] += 1
            self.taken[state][symbol] += 1
            if symbol not in self.follow[state]:
                self.follow[state][symbol] = len(self.passed)
                self.passed.append(0)
                self.ended.append(0)
                self.follow.append({})
                self.taken.append(Counter())
            state = self.follow[state][symbol]
        self.passed[state] += 1
        self.ended[state] += 1

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states, and all that follows them, agree within the bound."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.passed[a], self.passed[b]
            bound = math.sqrt(math.log(2 / SIGNIFICANCE) / 2) * (n ** -0.5 + m ** -0.5)
            if abs(self.ended[a] / n - self.ended[b] / m) > bound:
                return False
            for symbol in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a][symbol] / n - self.taken[b][symbol] / m) > bound:
                    return False
            pairs += [(self.follow[a][s], self.follow[b][s]) for s in self.follow[a].keys() & self.follow[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton at ``into``."""
        pairs = [(into, state)]
        while pairs:
            into, state = pairs.pop()
            self.passed[into] += self.passed[state]
            self.ended[into] += self.ended[state]
            self.taken[into].update(self.taken[state])
            for symbol, child in self.follow[state].items():
                if symbol in self.follow[into]:
                    pairs.append((self.follow[into][symbol], child))
                else:
                    self.follow[into][symbol] = child

    def _merge_states(self) -> None:
        """Take states breadth first; each joins the first kept one that it resembles, or is kept."""
        kept = [0]
        while True:
            settled = set(kept)
            edge = next(((s, symbol, child) for s in kept for symbol, child in self.follow[s].items()
                         if child not in settled), None)
            if edge is None:
                return
            parent, symbol, child = edge
            twin = next((s for s in kept if self._alike(s, child)), None)
            if twin is None:
                kept.append(child)
            else:
                self.follow[parent][symbol] = twin
                self._fold(twin, child)

    def log_likelihood(self, string: str) -> float:
        """The string's log-probability. Each state has seen every symbol, and an end, once more."""
        state, out = 0, 0.0
        for symbol in string:
            if state is None:
                out -= math.log(self.symbols + 1)
                continue
            out += math.log((self.taken[state][symbol] + 1) / (self.passed[state] + self.symbols + 1))
            state = self.follow[state].get(symbol)
        if state is None:
            return out - math.log(self.symbols + 1)
        return out + math.log((self.ended[state] + 1) / (self.passed[state] + self.symbols + 1))

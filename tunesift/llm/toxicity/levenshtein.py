"""Levenshtein automata intersected with a lexicon trie (Schulz and Mihov, 2002).

The Levenshtein automaton of a term is in state ``(i, e)`` when the input read so far is ``e``
edits away from the term's first ``i`` letters. In a trie, ``i`` becomes a node, so terms share the
states of their common prefixes. The product automaton is determinized lazily; after a short
warm-up, each letter costs one table lookup regardless of the lexicon's size.
"""

from __future__ import annotations

from collections.abc import Mapping

# The transition table is reset when it grows beyond this many states.
MAX_STATES = 50_000

_DEAD, _START = 0, 1


class FuzzyLexicon:
    """Matches words against a lexicon with a maximum edit distance per term."""

    def __init__(self, max_edits: Mapping[str, int]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [max(max_edits.values(), default=0)]
        self._ends: dict[int, tuple[str, int]] = {}
        self._letters = set("".join(max_edits))
        for term, edits in max_edits.items():
            node = 0
            for letter in term:
                node = self._children[node].setdefault(letter, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._budgets.append(0)
                self._budgets[node] = max(self._budgets[node], edits)
            self._ends[node] = term, edits
        self._reset()

    def _reset(self) -> None:
        self._numbers: dict[frozenset, int] = {}
        self._positions: list[frozenset] = []
        self._arcs: list[dict[str, int]] = []
        self._accepted: list[list[tuple[int, str]]] = []
        self._state([])
        self._state([(0, 0)])

    def _state(self, pending: list[tuple[int, int]]) -> int:
        """Get or create the state for the epsilon (deletion) closure of ``(node, edits)`` pairs."""
        min_edits: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                pending += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        positions = frozenset(min_edits.items())
        if positions not in self._numbers:
            self._numbers[positions] = len(self._positions)
            self._positions.append(positions)
            self._arcs.append({})
            terminals = [
                (edits, *self._ends[node])
                for node, edits in positions
                if node in self._ends
            ]
            self._accepted.append(
                sorted((e, term) for e, term, limit in terminals if e <= limit)
            )
        return self._numbers[positions]

    def _follow(self, state: int, letter: str) -> int:
        next_positions = []
        for node, edits in self._positions[state]:
            next_positions.append((node, edits + 1))
            children = self._children[node].items()
            next_positions += [
                (child, edits + (label != letter)) for label, child in children
            ]
        return self._state(next_positions)

    def matches(self, word: str) -> list[tuple[int, str]]:
        """Return ``(edits, term)`` for every term that matches ``word``, closest first."""
        if len(self._arcs) > MAX_STATES:
            self._reset()
        state = _START
        for letter in word:
            transitions = self._arcs[state]
            label = letter if letter in self._letters else ""
            if label not in transitions:
                transitions[label] = self._follow(state, label)
            if (state := transitions[label]) == _DEAD:
                break
        return self._accepted[state]

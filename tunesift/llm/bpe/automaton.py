"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts with one state that accepts any sequence of base symbols. Each merge ``u v``, in
priority order, then applies a gadget that makes two changes:

* every state with an outgoing arc ``u`` gains an arc ``uv`` to the target of the following ``v``;
* every arc ``u`` is redirected to a new copy of its target state, without the arc ``v``.

Exactly one accepting path spells a given word, and its labels are the word's tokens.

A dense transition table would need a cell per token pair, so states store only their excluded arcs.
A state that excludes ``v`` also excludes every later token formed by extending ``v`` to the right.
Token columns are ordered so that these exclusions form one contiguous range.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np

START_STATE = 0

_WORD_END = 1


class Merge(NamedTuple):
    """A BPE merge rule: the ids of the two input tokens and of the merged token."""

    left: int
    right: int
    merged: int


class _ExcludedArcRange(NamedTuple):
    """The column range ``[first, stop)`` for which a gadget's ``state`` has no arcs."""

    state: int
    first: int
    stop: int


class TokenAutomaton:
    """A tokenization DFA built from base ``symbols`` and ``merges``, both given as token ids."""

    def __init__(self, symbols: Sequence[int], merges: Sequence[Merge]) -> None:
        token_strings = {
            token: chr(code_point)
            for code_point, token in enumerate(symbols, _WORD_END + 1)
        }
        for left, right, merged in merges:
            if (
                merged in token_strings
                or left not in token_strings
                or right not in token_strings
            ):
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            token_strings[merged] = token_strings[left] + token_strings[right]
        self._letters, self._lengths, self._columns, self._targets = np.zeros(
            (4, max(token_strings) + 1), np.int64
        )
        self._letters[symbols] = [ord(token_strings[symbol]) for symbol in symbols]
        self._lengths[list(token_strings)] = list(map(len, token_strings.values()))
        intermediate_states = self._add_gadgets(symbols, merges)

        # A merge whose two tokens can never be adjacent adds no arc.
        applicable = self.has_arcs(
            intermediate_states, np.array([merge.right for merge in merges], np.int64)
        )
        for (left, right, merged), is_applicable in zip(merges, applicable):
            if not (is_applicable and left in token_strings and right in token_strings):
                del token_strings[merged]
        self._labels = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_string in token_strings.items():
            self._labels.add_word(token_string, token)
        self._labels.make_automaton()

    def _add_gadgets(
        self, symbols: Sequence[int], merges: Sequence[Merge]
    ) -> np.ndarray:
        """Apply each merge's gadget, and return the state between its two tokens at that step."""
        widths = defaultdict(lambda: 1)
        for left, _, merged in reversed(merges):
            widths[left] += widths[merged]

        # Assign columns in post-order: a token's right extensions in merge order, then the token.
        next_column, n_columns = {}, 0
        for symbol in symbols:
            next_column[symbol], n_columns = n_columns, n_columns + widths[symbol]
            self._columns[symbol] = n_columns - 1

        chains = defaultdict(list)
        intermediate_states = np.zeros(len(merges) + 1, np.int64)
        for state, (left, right, merged) in enumerate(merges, START_STATE + 1):
            intermediate_states[state] = self._targets[left]
            chains[left].append(
                _ExcludedArcRange(
                    state, next_column[right], int(self._columns[right]) + 1
                )
            )
            next_column[merged], next_column[left] = (
                next_column[left],
                next_column[left] + widths[merged],
            )
            self._columns[merged] = next_column[left] - 1
            self._targets[merged] = self._targets[right]
            self._targets[left] = state
        self._tabulate(list(chains.values()), intermediate_states, n_columns + 1)
        return intermediate_states[1:]

    def _tabulate(
        self,
        chains: list[list[_ExcludedArcRange]],
        parent_states: np.ndarray,
        width: int,
    ) -> None:
        """Build one table row per chain of states, where each state is a copy of the previous one.

        A cell covers a column range and stores the first state in the chain that excludes it.
        Exclusions inherited by the chain's first state are looked up in its parent state's row.
        """
        self._rows, self._originals = np.zeros((2, len(parent_states)), np.int64)
        cells, excluded_since = [], []
        for row, exclusions in enumerate(chains):
            states = [exclusion.state for exclusion in exclusions]
            self._rows[states], self._originals[states] = (
                row * width,
                parent_states[states[0]],
            )
            bounds = sorted(
                {0, *(bound for _, *interval in exclusions for bound in interval)}
            )
            first_states = [len(parent_states)] * len(bounds)
            for state, first, stop in reversed(exclusions):
                low = bisect_left(bounds, first)
                high = bisect_left(bounds, stop)
                first_states[low:high] = [state] * (high - low)
            cells += [row * width + bound for bound in bounds]
            excluded_since += first_states
        self._cells, self._refused_since = np.array(cells), np.array(excluded_since)

    def has_arcs(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an outgoing arc for the corresponding token."""
        has_arc = np.ones(len(states), bool)
        pending = np.flatnonzero(states != START_STATE)
        states = states[pending]
        while len(pending):
            flat_indices = self._rows[states] + self._columns[tokens[pending]]
            is_allowed = (
                self._refused_since[self._cells.searchsorted(flat_indices, "right") - 1]
                > states
            )
            has_arc[pending], states = is_allowed, self._originals[states]
            check_parent = is_allowed & (states != START_STATE)
            pending = pending[check_parent]
            states = states[check_parent]
        return has_arc

    def encode(
        self, symbols: np.ndarray, word_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words given as flat symbols and end offsets; return tokens in the same layout.

        Each word prefix also has a unique path, so a position stores one state and one last arc.
        All words are processed in lockstep, in time linear in their length.
        """
        word_starts = word_ends - np.diff(word_ends, prepend=0)
        code_points = np.insert(self._letters[symbols], word_ends, _WORD_END).astype(
            "<u4"
        )
        matches = self._labels.iter(code_points.tobytes().decode("utf-32-le"))
        last_indices, labels = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        word_indices = np.cumsum(code_points == _WORD_END)[last_indices]
        arc_ends = last_indices + 1 - word_indices
        depths = arc_ends - word_starts[word_indices]
        arc_origins = np.where(
            depths == self._lengths[labels], 0, arc_ends - self._lengths[labels]
        )

        states, last_arcs = np.full((2, len(symbols) + 1), START_STATE)
        by_depth = np.argsort(depths)
        for low, high in pairwise(np.cumsum(np.bincount(depths))):
            arcs = by_depth[low:high]
            arcs = arcs[self.has_arcs(states[arc_origins[arcs]], labels[arcs])]
            states[arc_ends[arcs]], last_arcs[arc_ends[arcs]] = (
                self._targets[labels[arcs]],
                labels[arcs],
            )

        on_path = np.zeros(len(states), bool)
        positions = word_ends
        while (unfinished := positions > word_starts).any():
            positions = positions[unfinished]
            word_starts = word_starts[unfinished]
            on_path[positions] = True
            positions = positions - self._lengths[last_arcs[positions]]
        return last_arcs[on_path], np.cumsum(on_path)[word_ends]

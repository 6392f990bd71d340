"""Suffix and LCP array construction by induced sorting, with priority queues in place of arrays.

Implements the external-memory variant (Bingmann, Fischer and Osipov, 2013) of SA-IS (Nong, Zhang
and Chan, 2009). A suffix is L-type if it is larger than the next suffix and S-type otherwise; an
S-type suffix that follows an L-type one is an LMS suffix. Given the sorted LMS suffixes, an
ascending scan induces the order of all L-type suffixes, and a descending scan that of all S-type
suffixes. The same two scans first assign names (integer IDs) to the LMS substrings, and the reduced
text of these names is sorted recursively.

A text consists of segments terminated by the separator 0, and no segment spans two blocks. Suffixes
end at their segment's separator, and ties are broken by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tunesift.llm.suffixes.external import WINDOW, PriorityQueue, BlockSequence

SEPARATOR = 0


class SuffixBatch(NamedTuple):
    """Consecutive suffixes of a scan.

    ``carried`` holds either a substring name or the length of the longest common prefix (LCP) with
    the previous suffix.
    """

    positions: np.ndarray
    carried: np.ndarray


def sorted_suffixes(
    text: BlockSequence, alphabet_size: int, max_prefix: int = 0
) -> Iterator[SuffixBatch]:
    """Yield all non-separator suffixes in descending order.

    Symbols must be less than ``alphabet_size``. If ``max_prefix`` is set, ``carried`` holds each
    suffix's LCP length with the previous suffix, capped at ``max_prefix``.
    """
    lms_order = _sort_lms_suffixes(text, alphabet_size)
    if max_prefix:
        seeds = _with_lcp_lengths(text, lms_order, max_prefix)
        tracker_factory = lambda: _LcpTracker(text, alphabet_size, max_prefix)
    else:
        seeds = (SuffixBatch(x, np.zeros_like(x)) for x in lms_order)
        tracker_factory = _NoOpTracker
    for _, *suffixes in _InducedSorter(text, alphabet_size, tracker_factory).run(seeds):
        yield SuffixBatch(*suffixes)


def _lms_positions(block: np.ndarray) -> np.ndarray:
    """Return the start offsets of a block's LMS suffixes, treating every separator as LMS."""
    run_ends = np.flatnonzero(np.append(block[:-1] != block[1:], True))
    run_symbols = block[run_ends]
    is_local_min = (run_symbols[:-2] > run_symbols[1:-1]) & (
        run_symbols[1:-1] < run_symbols[2:]
    )
    is_lms = block == SEPARATOR
    is_lms[run_ends[:-2][is_local_min] + 1] = True
    return np.flatnonzero(is_lms)


def _sort_lms_suffixes(text: BlockSequence, alphabet_size: int) -> Iterator[np.ndarray]:
    """Return the positions of the non-separator LMS suffixes in descending suffix order."""
    store, names_by_position = text.store, PriorityQueue(text.store, 2)
    lms_positions = BlockSequence(
        store, (start + _lms_positions(block) for start, block in text.blocks())
    )
    num_names = 0

    def sort_and_name_substrings() -> Iterator[np.ndarray]:
        nonlocal num_names
        non_separators = (
            x[text.take(x) != SEPARATOR] for _, x in lms_positions.blocks()
        )
        seeds, prev_class = (
            SuffixBatch(x, np.zeros_like(x)) for x in non_separators
        ), -1
        for is_lms, positions, classes in _InducedSorter(
            text, alphabet_size, _NameTracker
        ).run(seeds):
            positions, classes = positions[is_lms > 0], classes[is_lms > 0]
            if len(positions):
                names = num_names + np.cumsum(np.diff(classes, prepend=prev_class) != 0)
                names_by_position.push(np.stack([positions, names]))
                num_names, prev_class = int(names[-1]), classes[-1]
                yield positions

    def iter_reduced_blocks() -> Iterator[np.ndarray]:
        for _, positions in lms_positions.blocks():
            block = np.zeros(len(positions), np.min_scalar_type(num_names + 1))
            names = names_by_position.pop_below(positions[-1] + 1)[1]
            block[text.take(positions) != SEPARATOR] = num_names + 1 - names
            yield block

    substring_order = BlockSequence(store, sort_and_name_substrings())
    if num_names == len(substring_order):
        return (positions for _, positions in substring_order.blocks())
    reduced_text = BlockSequence(store, iter_reduced_blocks())
    return (
        lms_positions.take(x.positions)
        for x in sorted_suffixes(reduced_text, num_names + 1)
    )


def compute_lcp_lengths(
    text: BlockSequence, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Compute the LCP length of each suffix pair by direct comparison, capped at ``limit``."""
    lcp_lengths, pending = np.zeros(len(left), np.int64), np.arange(len(left))
    for offset in range(0, limit, WINDOW):
        left_windows, right_windows = (
            text.take(x[pending] + offset, windows=True) for x in (left, right)
        )
        stop_mask = (left_windows != right_windows) | (left_windows == SEPARATOR)
        first_stop = stop_mask.argmax(axis=1)
        is_full_match = (first_stop == 0) & ~stop_mask[:, 0]
        lcp_lengths[pending] += np.where(is_full_match, WINDOW, first_stop)
        if not len(pending := pending[is_full_match]):
            break
    return np.minimum(lcp_lengths, limit)


def _with_lcp_lengths(
    text: BlockSequence, order: Iterable[np.ndarray], limit: int
) -> Iterator[SuffixBatch]:
    last_position = len(text) - 1
    for positions in order:
        prev_positions = np.append(last_position, positions[:-1])
        yield SuffixBatch(
            positions, compute_lcp_lengths(text, positions, prev_positions, limit)
        )
        last_position = positions[-1]


class _NoOpTracker:
    """Pass-through tracker for scans that only need the suffix order."""

    def settle(
        self, buckets: np.ndarray, positions: np.ndarray, payloads: np.ndarray
    ) -> np.ndarray:
        """Compute the values of the scan's next suffixes from their queued payloads."""
        return payloads

    def pass_on(
        self, values: np.ndarray, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return payloads for the predecessors of ``inducers``, which start with ``symbols``."""
        return values[inducers]


class _NameTracker(_NoOpTracker):
    """Assigns the same name to equal substrings: those with the same bucket and inducer name."""

    def __init__(self) -> None:
        self._bucket = self._carried = self._name = -1

    def settle(
        self, buckets: np.ndarray, positions: np.ndarray, payloads: np.ndarray
    ) -> np.ndarray:
        is_new_name = np.empty(len(buckets), bool)
        is_new_name[0] = buckets[0] != self._bucket or payloads[0] != self._carried
        is_new_name[1:] = (buckets[1:] != buckets[:-1]) | (
            payloads[1:] != payloads[:-1]
        )
        names = self._name + is_new_name.cumsum()
        self._bucket, self._carried, self._name = buckets[-1], payloads[-1], names[-1]
        return names


class _LcpTracker(_NoOpTracker):
    """Induces LCP lengths (Fischer, 2011).

    The LCP of two adjacent suffixes in a bucket is one plus the minimum LCP over the range between
    their inducers. A seed's payload is its LCP with the next seed in scan order.
    """

    def __init__(self, text: BlockSequence, alphabet_size: int, limit: int) -> None:
        self._text, self._limit = text, limit
        self._last = np.array([[-1], [len(text) - 1], [0]])
        self._least_since = np.zeros(alphabet_size, np.min_scalar_type(limit + 1))

    def settle(
        self, buckets: np.ndarray, positions: np.ndarray, payloads: np.ndarray
    ) -> np.ndarray:
        entries = np.concatenate(
            [self._last, np.stack([buckets, positions, payloads])], axis=1
        )
        prev_entries, self._last = entries[:, :-1], entries[:, -1:]
        lcp_lengths = np.where(buckets & 1, prev_entries[2], payloads)
        if len(bucket_starts := np.flatnonzero(buckets != prev_entries[0])):
            lcp_lengths[bucket_starts] = compute_lcp_lengths(
                self._text,
                positions[bucket_starts],
                prev_entries[1][bucket_starts],
                self._limit,
            )
        return lcp_lengths

    def pass_on(
        self, values: np.ndarray, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        values = np.append(values, self._limit).astype(self._least_since.dtype)
        prev_minima, self._least_since = self._least_since, np.minimum(
            self._least_since, values.min()
        )
        order = np.argsort(symbols, kind="stable")
        inducers = inducers[order]
        symbols = symbols[order]
        first = np.flatnonzero(np.diff(symbols, prepend=SEPARATOR))
        last = np.roll(first, -1) - 1

        range_minima = np.roll(np.minimum.reduceat(values, inducers + 1), 1)
        range_minima[first] = np.minimum(
            prev_minima[symbols[first]], np.minimum.accumulate(values)[inducers[first]]
        )
        self._least_since[symbols[last]] = np.minimum.accumulate(values[::-1])[
            -2 - inducers[last]
        ]
        payloads = np.empty_like(order)
        payloads[order] = np.minimum(range_minima + 1, self._limit)
        return payloads


class _InducedSorter:
    """Runs the ascending and descending scans over ``(key, position, payload)`` queue entries.

    The key orders entries by the suffix's bucket, then by the rank of its inducer. Each symbol has
    two buckets: one for induced suffixes, followed by one for seed suffixes.
    """

    def __init__(
        self,
        text: BlockSequence,
        alphabet_size: int,
        tracker_factory: Callable[[], _NoOpTracker],
    ) -> None:
        self._text = text
        self._alphabet = alphabet_size
        self._carrier = tracker_factory
        self._rank_bits = len(text).bit_length()
        if self._rank_bits + alphabet_size.bit_length() > 61:
            raise ValueError("the text is too long for 64-bit keys; use more shards")

    def run(self, seeds: Iterable[SuffixBatch]) -> Iterator[np.ndarray]:
        """Induce the descending order of all suffixes from LMS seeds in descending order.

        The first row of each returned batch is an LMS flag.
        """
        ascending_queue = PriorityQueue(self._text.store, 3)
        descending_queue = PriorityQueue(self._text.store, 3)
        self._seed(ascending_queue, seeds, False)
        for start, block in self._text.blocks():
            ends = start + np.flatnonzero(block == SEPARATOR)
            ascending_queue.push(
                np.stack([1 << self._rank_bits | ends, ends, np.zeros_like(ends)])
            )
        batches = self._in_batches(self._scan(ascending_queue, False))
        self._seed(
            descending_queue,
            (SuffixBatch(*x[1:].compress(x[0], axis=1)) for x in batches),
            True,
        )
        return self._in_batches(self._scan(descending_queue, True))

    def _buckets(self, symbols: np.ndarray, descending: bool) -> np.ndarray:
        buckets = 2 * symbols.astype(np.int64)
        return 2 * self._alphabet - buckets if descending else buckets

    def _seed(
        self, queue: PriorityQueue, seeds: Iterable[SuffixBatch], descending: bool
    ) -> None:
        """Enqueue seed suffixes, which must arrive in reverse scan order."""
        rank = len(self._text)
        for positions, payloads in seeds:
            buckets = self._buckets(self._text.take(positions), descending) + 1
            ranks = np.arange(rank, rank - len(positions), -1)
            rank = rank - len(positions)
            queue.push(
                np.stack([buckets << self._rank_bits | ranks, positions, payloads])
            )

    def _scan(
        self, queue: PriorityQueue, descending: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Pop suffixes and push their predecessors. Flag L-type suffixes, or LMS if descending."""
        tracker, rank, lookahead = self._carrier(), 0, 64
        while (entries := queue.peek(lookahead)).shape[1]:
            buckets = entries[0] >> self._rank_bits
            positions = entries[1]
            symbols = self._text.take(
                np.where(positions, positions, len(self._text)) - 1
            )
            target_buckets = self._buckets(symbols, descending)
            has_predecessor = symbols != SEPARATOR
            is_inducer = has_predecessor & (target_buckets >= buckets)

            # Pop entries in bulk, stopping at the first that a newly induced entry would precede.
            min_targets = np.minimum.accumulate(
                np.where(is_inducer, target_buckets, buckets[-1])
            )
            size = 1 + np.count_nonzero(buckets[1:] <= min_targets[:-1])
            queue.discard_below(entries[0, size - 1] + 1)
            buckets = buckets[:size]
            positions = positions[:size]
            inducers = is_inducer[:size].nonzero()[0]

            values = tracker.settle(buckets, positions, entries[2, :size])
            keys = target_buckets[inducers] << self._rank_bits | rank + inducers
            payloads = tracker.pass_on(values, inducers, symbols[inducers])
            queue.push(np.array([keys, positions[inducers] - 1, payloads]))
            rank = rank + size
            lookahead = min(2 * size + lookahead // 4 + 32, self._text.store.batch_rows)

            is_induced = buckets & 1 == 0
            yield (
                is_induced & (has_predecessor > is_inducer)[:size]
                if descending
                else is_induced
            ), positions, values

    def _in_batches(
        self, chunks: Iterable[tuple[np.ndarray, ...]]
    ) -> Iterator[np.ndarray]:
        pending, size = [], 0
        for chunk in chunks:
            pending.append(np.array(chunk))
            if (size := size + len(chunk[0])) >= self._text.store.batch_rows:
                yield np.concatenate(pending, axis=1)
                pending, size = [], 0
        if pending:
            yield np.concatenate(pending, axis=1)

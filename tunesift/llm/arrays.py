"""Hashing, sorting and grouping arrays of 64-bit integers inside a task."""

from __future__ import annotations

import numpy as np

# Multiplying by this odd number spreads integers one to one over the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).view(np.int64)

_CHUNK_SIZE = 16_384


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one by the finaliser of SplitMix64, a cache-sized run at a time."""
    mixed = values + HASH_MULTIPLIER
    for start in range(0, len(mixed), _CHUNK_SIZE):
        run = mixed[start : start + _CHUNK_SIZE].view(np.uint64)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            run ^= run >> np.uint64(shift)
            run *= np.uint64(factor)
        run ^= run >> np.uint64(31)
    return mixed


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Like ``np.argsort``, but faster: keys are sorted as values, with their places as low bits.

    Keys too wide for that are sorted by their high bits, which leaves a merge sort little to do.
    """
    if len(keys) < 512:
        return keys.argsort()
    place_bits = len(keys).bit_length()
    lowest = int(keys.min())
    dropped_bits = max(0, (int(keys.max()) - lowest).bit_length() + place_bits - 62)
    packed = ((keys >> dropped_bits) - (lowest >> dropped_bits)) << place_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << place_bits) - 1
    return packed[keys[packed].argsort(kind="stable")] if dropped_bits else packed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for hashes, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    order = fast_argsort(values)
    ordered = values[order]
    is_new = np.ones(len(values), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_new[1:])
    places = np.empty(len(values), np.int64)
    places[order] = is_new.cumsum() - 1
    return ordered[is_new], places


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the sums of each row of ``counts``, and each key's place."""
    distinct, places = unique_with_inverse(keys)
    sums = np.zeros((len(counts), len(distinct)), np.int64)
    for total, row in zip(sums, counts):
        np.add.at(total, places, row)
    return distinct, sums, places


def among(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(members):
        return np.zeros(len(values), bool)
    return members.take(members.searchsorted(values), mode="clip") == values

"""The shard-local part of the Chinese restaurant hierarchy.

Level ``i`` has a restaurant for each context of ``i`` words. Each of its tables sends one customer
to the parent restaurant, whose context drops the earliest word. A restaurant's dishes span many
shards, so its totals are aggregated across all shards, as are the totals of split dishes.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tunesift.llm.arrays import (
    HASH_MULTIPLIER,
    among,
    unique_with_inverse,
    fast_argsort,
)
from tunesift.llm.language_model.grams import sequence_keys
from tunesift.llm.language_model.seating import Seating


class Prior(NamedTuple):
    """The Pitman-Yor parameters shared by all restaurants at one level."""

    discount: float
    strength: float

    def predict(
        self, dish: np.ndarray, restaurant: np.ndarray, parent_probs: np.ndarray
    ) -> np.ndarray:
        """Return dish probabilities from customer and table counts per dish and restaurant."""
        backoff = (self.strength + self.discount * restaurant[1]) * parent_probs
        return (dish[0] - self.discount * dish[1] + backoff) / (
            self.strength + restaurant[0]
        )


class Level(NamedTuple):
    """The dishes at one level. ``members`` maps each n-gram or child dish to its dish index."""

    members: np.ndarray
    restaurants: np.ndarray
    split_dishes: np.ndarray
    split_totals: np.ndarray

    def gather(self, values: np.ndarray) -> np.ndarray:
        """Sum the members' values by dish."""
        return np.bincount(self.members, values, len(self.restaurants)).astype(np.int64)


class Hierarchy:
    """The dishes at every level for a set of n-grams, and the ``keys`` of the totals they need.

    A level's ``restaurants`` and ``split_totals`` are indices into ``keys``. Its dishes are ordered
    by their own keys, so dishes common to two hierarchies have the same relative order.
    """

    def __init__(self, ngrams: np.ndarray, split_keys: np.ndarray) -> None:
        levels, required_keys = [], []
        for length in range(len(ngrams), 0, -1):
            ngrams, members = _unique_columns(ngrams[:length])
            dish_keys = sequence_keys(ngrams)
            split_dishes = np.flatnonzero(
                among(
                    dish_keys * HASH_MULTIPLIER, np.sort(split_keys * HASH_MULTIPLIER)
                )
            )
            levels.insert(0, (members, split_dishes))
            # Invert the dish key's bits to avoid colliding with the restaurant for the same words.
            required_keys[:0] = [sequence_keys(ngrams[1:]), ~dish_keys[split_dishes]]
        (keys,), indices = _unique_columns(np.concatenate(required_keys)[None])
        self.keys, ranks = unique_with_inverse(keys)
        indices = iter(
            np.split(ranks[indices], np.cumsum([len(keys) for keys in required_keys]))
        )
        self.levels = [
            Level(members, next(indices), x, next(indices)) for members, x in levels
        ]

    def occurrences(self, counts: np.ndarray) -> list[np.ndarray]:
        """Roll up n-gram ``counts`` into occurrence counts per dish at each level."""
        sums = [counts]
        for level in reversed(self.levels):
            sums.insert(0, level.gather(sums[0]))
        return sums[:-1]

    def customers(
        self, tokens: np.ndarray, tables: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Return customer counts per dish: ``tokens`` at the highest level, child tables below."""
        return [*(level.gather(x) for level, x in zip(self.levels, tables[1:])), tokens]

    def tally(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """Aggregate each level's per-dish values into a partial sum per key."""
        sums = np.zeros(len(self.keys), np.int64)
        for level, level_values in zip(self.levels, values):
            np.add.at(sums, level.restaurants, level_values)
            np.add.at(sums, level.split_totals, level_values[level.split_dishes])
        return sums

    def tally_seatings(self, seatings: Sequence[Seating]) -> np.ndarray:
        """Aggregate the seatings into partial customer and table counts per key."""
        customers = [x.customers for x in seatings]
        tables = [x.tables for x in seatings]
        return np.stack([self.tally(customers), self.tally(tables)])

    def first_seatings(self, counts: np.ndarray) -> list[Seating]:
        """Initialize the seatings with one table per dish."""
        tables = [np.ones(len(level.restaurants), np.int64) for level in self.levels]
        return list(
            map(
                Seating.together, self.customers(self.levels[-1].gather(counts), tables)
            )
        )

    def predict(
        self,
        local_counts: Sequence[np.ndarray],
        totals: np.ndarray,
        priors: Sequence[Prior],
        base_prob: float,
    ) -> list[np.ndarray]:
        """Return the base probability, then each level's probabilities indexed by member.

        ``local_counts`` holds customer and table counts per dish at each level, and ``totals``
        holds the global counts per key.
        """
        probabilities = [np.full(len(self.levels[0].restaurants), base_prob)]
        for level, dish_counts, prior in zip(self.levels, local_counts, priors):
            dish_counts = np.array(dish_counts)
            dish_counts[:, level.split_dishes] = totals[:, level.split_totals]
            restaurant_counts = totals.take(level.restaurants, axis=1)
            probabilities.append(
                prior.predict(dish_counts, restaurant_counts, probabilities[-1])[
                    level.members
                ]
            )
        return probabilities

    def sweep(
        self,
        seatings: Sequence[Seating],
        remote_totals: np.ndarray,
        priors: Sequence[Prior],
        base_prob: float,
        rng: np.random.Generator,
    ) -> list[Seating]:
        """Run a Gibbs sweep over all levels, longest contexts first, given other shards' totals.

        An auxiliary Gamma(strength / discount + tables) variable per restaurant replaces the
        new-table weight ``strength + discount * tables`` and makes the restaurant's dishes
        conditionally independent.
        """
        totals = remote_totals + self.tally_seatings(seatings)
        parent_probs_by_level = self.predict(
            [(x.customers, x.tables) for x in seatings[:-1]], totals, priors, base_prob
        )
        resampled: list[Seating] = []
        for level, seating, prior, parent_probs in reversed(
            list(zip(self.levels, seatings, priors, parent_probs_by_level))
        ):
            if resampled:
                seating = seating.resized(level.gather(resampled[0].tables), rng)
            new_table_weights = prior.discount * rng.standard_gamma(
                prior.strength / prior.discount + totals[1]
            )
            resampled.insert(
                0,
                seating.reseated(
                    prior.discount,
                    new_table_weights[level.restaurants] * parent_probs,
                    rng,
                ),
            )
        return resampled


def _unique_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's distinct columns in hash order, and the inverse indices."""
    hashes, inverse = unique_with_inverse(sequence_keys(matrix) * HASH_MULTIPLIER)
    unique_indices = np.empty(len(hashes), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return matrix.take(unique_indices, axis=1), inverse


def count_unique_columns(entries: np.ndarray) -> np.ndarray:
    """Return the distinct columns, grouped by the first row, with counts appended as a last row."""
    distinct, inverse = _unique_columns(entries)
    return np.vstack([distinct, np.bincount(inverse)]).take(
        fast_argsort(distinct[0] * HASH_MULTIPLIER), axis=1
    )

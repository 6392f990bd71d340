"""Chinese restaurant process (CRP) seatings and a Gibbs sampler vectorized over a shard's dishes.

In CRP terminology, a restaurant is a context, and a dish here is one word in one restaurant.
``tables`` holds each dish's table count, and ``sizes`` holds the table sizes, grouped by dish.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Seating(NamedTuple):
    """The table count per dish (at least one) and the customer count per table."""

    tables: np.ndarray
    sizes: np.ndarray

    @classmethod
    def together(cls, customers: np.ndarray) -> Seating:
        """Create a seating with one table per dish, which corresponds to Kneser-Ney smoothing."""
        return cls(np.ones_like(customers), customers)

    def _per_dish(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.tables) - self.tables)

    @property
    def customers(self) -> np.ndarray:
        """The customer count per dish."""
        return self._per_dish(self.sizes)

    def _with_sizes(self, sizes: np.ndarray) -> Seating:
        return Seating(self._per_dish((sizes > 0).astype(np.int64)), sizes[sizes > 0])

    def resized(self, customers: np.ndarray, rng: np.random.Generator) -> Seating:
        """Rescale to new customer counts after child tables are added or removed.

        Tables gain or lose customers in proportion to their size, with stochastic rounding.
        """
        old_counts = self.customers
        dishes = np.repeat(np.arange(len(old_counts)), self.tables)
        cum_sizes = np.cumsum(self.sizes) - (np.cumsum(old_counts) - old_counts)[dishes]
        cum_sizes = (
            cum_sizes * customers[dishes] + rng.integers(old_counts)[dishes]
        ) // old_counts[dishes]
        return self._with_sizes(
            np.diff(cum_sizes + (np.cumsum(customers) - customers)[dishes], prepend=0)
        )

    def reseated(
        self, discount: float, new_table_weights: np.ndarray, rng: np.random.Generator
    ) -> Seating:
        """Run one blocked Gibbs step, given each dish's weight for opening a new table.

        Each customer is selected for resampling with probability 0.5. Tables with an unselected
        customer draw a weight from Gamma(size - discount). Given these weights, selected customers
        independently join one of those tables or open a new one. A table with multiple customers
        that are all selected is left unchanged in this step.
        """
        # Most dishes have a single customer and only one possible seating, so skip them.
        has_multiple = self.customers > 1
        resampled = Seating(
            self.tables[has_multiple], self.sizes[has_multiple.repeat(self.tables)]
        )
        resampled = resampled._moved(discount, new_table_weights[has_multiple], rng)
        tables = self.tables.copy()
        tables[has_multiple] = resampled.tables
        sizes = np.ones(tables.sum(), np.int64)
        sizes[has_multiple.repeat(tables)] = resampled.sizes
        return Seating(tables, sizes)

    def _moved(
        self, discount: float, new_table_weights: np.ndarray, rng: np.random.Generator
    ) -> Seating:
        n_selected = rng.binomial(self.sizes, 0.5)
        has_unselected = n_selected < self.sizes
        n_selected[~has_unselected & (self.sizes > 1)] = 0
        selected_per_dish = self._per_dish(n_selected)
        candidate_tables = np.flatnonzero(
            has_unselected & np.repeat(selected_per_dish > 0, self.tables)
        )
        weights = np.zeros(len(n_selected))
        weights[candidate_tables] = rng.standard_gamma(
            self.sizes[candidate_tables] - discount
        )
        weight_sums = self._per_dish(weights)

        n_joining = np.zeros_like(selected_per_dish)
        active_dishes = np.flatnonzero(weight_sums)
        join_probs = weight_sums[active_dishes] / (
            weight_sums[active_dishes] + new_table_weights[active_dishes]
        )
        n_joining[active_dishes] = rng.binomial(
            selected_per_dish[active_dishes], join_probs
        )
        dishes = np.repeat(active_dishes, n_joining[active_dishes])
        stops = np.cumsum(self.tables)
        cum_weights = np.cumsum(weights)
        draws = (
            cum_weights[stops[dishes] - 1]
            - rng.random(len(dishes)) * weight_sums[dishes]
        )
        assignments = cum_weights.searchsorted(draws).clip(
            (stops - self.tables)[dishes], stops[dishes] - 1
        )
        sizes = (
            self.sizes
            - n_selected
            + np.bincount(assignments, minlength=len(n_selected))
        )

        n_new_tables = selected_per_dish - n_joining
        new_sizes = np.insert(sizes, np.repeat(stops, n_new_tables), 1)
        return Seating(self.tables + n_new_tables, new_sizes)._with_sizes(new_sizes)

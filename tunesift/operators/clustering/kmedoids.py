"""K-medoids with squared Euclidean distance, for several values of k at once.

A point's sum of squared distances to its cluster's members increases with its distance to the
cluster mean. The best medoid is therefore the member nearest to the mean, and an exact update takes
two linear passes instead of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from tunesift.operators.clustering.batches import Batch, concatenate, take
from tunesift.operators.clustering.geometry import nearest_centres, squared_norms
from tunesift.operators.clustering.lloyd import Fit, Goal, measure
from tunesift.operators.clustering.points import Points
from tunesift.operators.clustering.seeding import (
    LANDMARKS,
    draw_landmarks,
    single_cluster,
)


@dataclass(frozen=True)
class Medoids:
    """The medoids' ``point_id`` values in ascending order, and their clusters in the same order."""

    ids: np.ndarray
    fit: Fit


def _find_medoid_candidates(points: Points, fits: Sequence[Fit]) -> list[Batch]:
    """For each fit, find the member nearest each cluster mean; ``gap`` is the squared distance."""

    def select_nearest_per_cluster(batch: Batch) -> Batch:
        order = np.lexsort((batch["point_id"], batch["gap"], batch["cluster"]))
        return take(
            batch, order[np.unique(batch["cluster"][order], return_index=True)[1]]
        )

    def find_batch_candidates(batch: Batch, fit: Fit) -> Batch:
        labels = nearest_centres(batch["features"], fit.centres)
        sq_distances = squared_norms(batch["features"] - fit.means[labels])
        return select_nearest_per_cluster(
            {**batch, "cluster": labels, "gap": sq_distances}
        )

    return points.fold(
        lambda batch: [find_batch_candidates(batch, fit) for fit in fits],
        lambda left, right: [
            select_nearest_per_cluster(concatenate(pair)) for pair in zip(left, right)
        ],
    )


def _sort_by_point_id(medoids: Batch) -> Batch:
    return take(medoids, np.argsort(medoids["point_id"]))


def kmedoids(
    points: Points, k_values: Iterable[int], *, seed: int, tolerance: float = 1e-3
) -> dict[int, Medoids]:
    """Fit each k that doesn't exceed the number of points, from random initial medoids.

    A fit converges when updating its medoids would reduce the cost by at most a fraction
    ``tolerance``.
    """
    global_fit = single_cluster(points)
    if global_fit is None:
        return {}
    k_values = list(k_values)
    (landmarks,) = draw_landmarks(points, global_fit, max(LANDMARKS, *k_values), seed)
    probabilities = landmarks["weight"] / landmarks["weight"].sum()

    def sample_medoids(k: int) -> Batch:
        indices = np.random.default_rng([seed, k]).choice(
            len(probabilities), k, replace=False, p=probabilities
        )
        return _sort_by_point_id(take(landmarks, indices))

    active = {
        Goal(0, k): sample_medoids(k) for k in k_values if k <= len(probabilities)
    }
    converged = {}
    while active:
        centres = {goal: medoids["features"][None] for goal, medoids in active.items()}
        fits = {goal: fit for goal, (fit,) in measure(points, centres).items()}
        for (goal, fit), candidates in zip(
            fits.items(), _find_medoid_candidates(points, list(fits.values()))
        ):
            cost_reduction = (
                fit.gain - fit.sizes[candidates["cluster"]] @ candidates["gap"]
            )
            if (
                cost_reduction > tolerance * fit.sse
                and len(candidates["gap"]) == goal.k
            ):
                active[goal] = _sort_by_point_id(candidates)
            else:
                converged[goal.k] = Medoids(active.pop(goal)["point_id"], fit)
    return dict(sorted(converged.items()))

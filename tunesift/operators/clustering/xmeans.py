"""X-means (Pelleg and Moore, 2000): k-means with automatic selection of k."""

from __future__ import annotations

import math
from functools import partial

import numpy as np

from tunesift.operators.clustering.kmeans import (
    TOLERANCE,
    divide_clusters,
    in_row_order,
)
from tunesift.operators.clustering.lloyd import Fit, Goal, best_fit, converge, measure
from tunesift.operators.clustering.points import Points
from tunesift.operators.clustering.seeding import single_cluster

# Trial splits only need to converge enough to be scored; accepted splits are refined afterwards.
_TRIAL_TOLERANCE = 5e-3


def information_criterion(fit: Fit) -> float:
    """Return the BIC under a spherical Gaussian model with shared variance; higher is better."""
    k, n_features = fit.centres.shape
    n_rows = fit.sizes.sum()
    if n_rows <= k:
        return -math.inf
    variance = (fit.sse - fit.gain) / (n_features * (n_rows - k))
    if variance <= 0:
        return math.inf
    log_likelihood = (
        fit.sizes @ np.log(fit.sizes / n_rows)
        - n_rows * n_features / 2 * math.log(2 * math.pi * variance)
        - n_features * (n_rows - k) / 2
    )
    return log_likelihood - k * (n_features + 1) / 2 * math.log(n_rows)


def xmeans(
    points: Points, *, seed: int, max_clusters: int = 10, starts: int = 25
) -> Fit | None:
    """Start from two clusters and keep bisecting clusters while their BIC improves.

    Trial splits for all clusters share the same passes over the data. If the qualifying splits
    would exceed ``max_clusters``, those with the largest BIC gain are applied. Clusters are ordered
    by their smallest ``point_id``. Returns None if there are no points.
    """
    fit = single_cluster(points)
    if fit is None:
        return None
    k = 0
    while k < len(fit.centres) < max_clusters:
        k = len(fit.centres)
        trials = divide_clusters(points, fit, [2], starts, seed, _TRIAL_TOLERANCE)
        splits = {
            goal.parent: trial
            for goal, trial in trials.items()
            if len(trial.centres) == 2
        }
        bic_gains = {
            parent: information_criterion(trial)
            - information_criterion(fit.select([parent]))
            for parent, trial in splits.items()
        }
        candidates = [
            parent for parent, gain in bic_gains.items() if gain > 0 or k == 1
        ]
        selected = sorted(candidates, key=bic_gains.get, reverse=True)[
            : max_clusters - k
        ]
        if not selected:
            break
        unsplit_centres = np.delete(fit.means, selected, axis=0)
        centres = np.vstack(
            [unsplit_centres, *(splits[parent].means for parent in selected)]
        )
        goal = Goal(0, len(centres))
        fit = best_fit(
            converge({goal: centres[None]}, partial(measure, points), TOLERANCE)[goal]
        )
    return in_row_order(points, [fit])[0]

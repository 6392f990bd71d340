"""Brute-force reference implementations: sequential textbook algorithms on in-memory matrices."""

from __future__ import annotations

import math
import statistics
from itertools import combinations

import numpy as np

from tunesift.catalogue import NUMERIC_FEATURES


def track_vectors(
    tracks: list[dict], clean: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tracks' row ids and feature vectors, ordered by row id."""
    tracks = sorted(tracks, key=lambda track: track["row_id"])
    columns = []
    for name in NUMERIC_FEATURES:
        values = np.array([track[name] for track in tracks], dtype=float)
        finite_values = values[np.isfinite(values)]
        fill_value = statistics.median(finite_values) if len(finite_values) else 0.0
        if clean and (finite_values == np.floor(finite_values)).all():
            fill_value = round(fill_value)
        values[~np.isfinite(values)] = fill_value
        columns.append(
            (values - values.mean()) / values.std() if np.ptp(values) else 0 * values
        )

    def clean_language(text: str | None) -> str:
        is_invalid = (
            text is None or clean and (text.startswith("?") or text[-1:].isspace())
        )
        return "<NA>" if is_invalid else text

    languages = [clean_language(track["language"]) for track in tracks]
    columns += [
        [language == level for language in languages]
        for level in sorted(set(languages))
    ]
    flags = [
        "<NA>" if track["explicit"] is None else str(track["explicit"])
        for track in tracks
    ]
    levels = sorted(set(flags))
    if len(levels) == 3:
        columns += [[flag == level for flag in flags] for level in levels]
    else:
        columns.append([levels.index(flag) for flag in flags])
    return (
        np.array([track["row_id"] for track in tracks]),
        np.array(columns, dtype=float).T,
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances directly from coordinate differences."""
    return np.array([np.sqrt(((right - vector) ** 2).sum(axis=1)) for vector in left])


def cluster_means(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each non-empty cluster, ordered by label."""
    return np.array(
        [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def sse(vectors: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each row to its cluster centroid."""
    cluster_indices = np.unique(labels, return_inverse=True)[1]
    return float(
        ((vectors - cluster_means(vectors, labels)[cluster_indices]) ** 2).sum()
    )


def silhouette_values(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the silhouette coefficient of each row."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = []
    for distances, label in zip(pairwise_distances(vectors, vectors), labels):
        totals = np.bincount(labels, distances)
        intra = totals[label] / max(sizes[label] - 1, 1)
        inter = np.delete(totals / sizes, label).min()
        is_undefined = sizes[label] == 1 or intra == inter == 0
        scores.append(0.0 if is_undefined else (inter - intra) / max(intra, inter))
    return np.array(scores)


def validity_scores(vectors: np.ndarray, labels: np.ndarray) -> tuple:
    """Return the silhouette, Calinski-Harabasz and Davies-Bouldin scores, excluding noise rows."""
    vectors, labels = vectors[labels != -1], labels[labels != -1]
    n, k = len(labels), len(set(labels))
    if k < 2:
        return None, None, None
    within = sse(vectors, labels)
    between = sse(vectors, 0 * labels) - within
    ratio = (
        None
        if k == n
        else 1.0 if within < 1e-20 else between / (k - 1) / (within / (n - k))
    )
    centroids = cluster_means(vectors, labels)
    scatter = [
        pairwise_distances([centroid], vectors[labels == label]).mean()
        for centroid, label in zip(centroids, np.unique(labels))
    ]
    separation = pairwise_distances(centroids, centroids)
    max_similarity = (
        np.add.outer(scatter, scatter)
        / np.where(separation > 1e-12, separation, np.inf)
    ).max(axis=1)
    return (
        float(silhouette_values(vectors, labels).mean()),
        ratio,
        float(max_similarity.mean()),
    )


def relabel_by_first_occurrence(labels) -> np.ndarray:
    """Renumber labels from 0 in order of first occurrence, keeping noise as -1."""
    label_map = {-1: -1}
    return np.array(
        [label_map.setdefault(label, len(label_map) - 1) for label in labels]
    )


def best_kmeans_sse(vectors: np.ndarray, k: int, n_init: int = 100) -> float:
    """Return the lowest SSE over ``n_init`` runs of Lloyd's algorithm with k-means++ seeding."""
    rng = np.random.default_rng(k)
    sq_norms = (vectors**2).sum(axis=1)
    run_sses = []

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (
            sq_norms[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
        ).clip(0)

    for _ in range(n_init):
        centroids = rng.choice(vectors, 1)
        while len(centroids) < k:
            weights = squared_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(vectors, p=weights / weights.sum())]
            )
        labels = squared_distances(centroids).argmin(axis=1)
        prev_labels = None
        while not np.array_equal(labels, prev_labels):
            labels, prev_labels = (
                squared_distances(cluster_means(vectors, labels)).argmin(axis=1),
                labels,
            )
        run_sses.append(sse(vectors, labels))
    return min(run_sses)


def dbscan(
    vectors: np.ndarray, radius: float, min_samples: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Return DBSCAN labels and core-point flags, expanding one cluster at a time in row order."""
    is_neighbour = pairwise_distances(vectors, vectors) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_samples
    labels = np.full(len(vectors), -1)
    for seed_point in np.flatnonzero(is_core):
        if labels[seed_point] == -1:
            cluster_id = labels.max() + 1
            frontier = [seed_point]
            while frontier:
                neighbours = np.flatnonzero(
                    is_neighbour[frontier.pop()] & (labels == -1)
                )
                labels[neighbours] = cluster_id
                frontier += list(neighbours[is_core[neighbours]])
    return labels, is_core


def ward_linkage(vectors: np.ndarray) -> list[tuple[int, int, float, int]]:
    """Return the Ward merges in order, as (right index, left index, height, merged size)."""
    centroids = vectors.astype(float)
    sizes = np.ones(len(vectors))
    merges = []
    heights = pairwise_distances(centroids, centroids) + np.diag(
        np.full(len(centroids), np.inf)
    )
    rounded_heights = heights.round(9)
    for _ in range(len(vectors) - 1):
        left, right = np.unravel_index(rounded_heights.argmin(), rounded_heights.shape)
        total = sizes[left] + sizes[right]
        merges.append((int(right), int(left), float(heights[left, right]), int(total)))
        centroids[left] = (
            sizes[left] * centroids[left] + sizes[right] * centroids[right]
        ) / total
        sizes[left], sizes[right] = total, 0
        row = pairwise_distances([centroids[left]], centroids)[0] * np.sqrt(
            2 * total * sizes / (total + sizes)
        )
        row[left] = row[sizes == 0] = np.inf
        for matrix, values in ((heights, row), (rounded_heights, row.round(9))):
            matrix[left] = matrix[:, left] = values
            matrix[right] = matrix[:, right] = np.inf
    return merges


def cut_dendrogram(merges: list[tuple], k: int) -> np.ndarray:
    """Return the labels from cutting the dendrogram into ``k`` clusters."""
    labels = np.arange(len(merges) + 1)
    for right, left, *_ in merges[: max(len(labels) - k, 0)]:
        labels[labels == right] = left
    return relabel_by_first_occurrence(labels)


def linkage(
    distance_matrix: np.ndarray, linkage_fn
) -> list[tuple[int, int, float, int]]:
    """Return merges in ``ward_linkage`` format; ``linkage_fn`` reduces inter-cluster distances."""
    clusters = {row: [row] for row in range(len(distance_matrix))}
    merges = []
    while len(clusters) > 1:
        height, left, right = min(
            (
                linkage_fn(distance_matrix[np.ix_(clusters[left], clusters[right])]),
                left,
                right,
            )
            for left, right in combinations(clusters, 2)
        )
        clusters[left] += clusters.pop(right)
        merges.append((right, left, float(height), len(clusters[left])))
    return merges


def principal_components(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top three PCA loadings, explained variance ratios and projections, using SVD."""
    centred = vectors - vectors.mean(axis=0)
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    loadings = np.array(
        [row * np.sign(row[np.abs(row).argmax()]) for row in components[:3]]
    )
    return (
        loadings,
        (singular_values**2 / (singular_values**2).sum())[:3],
        centred @ loadings.T,
    )


class DecisionTree:
    """An unpruned Gini tree fitted on a bootstrap sample, trying sqrt(n_features) per split."""

    def __init__(
        self, vectors: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ):
        self.gains = np.zeros(vectors.shape[1])
        self._random = rng
        bootstrap = rng.integers(len(labels), size=len(labels))
        self._root = self._grow(
            vectors[bootstrap], np.eye(labels.max() + 1)[labels[bootstrap]]
        )

    def _grow(self, vectors: np.ndarray, one_hot: np.ndarray):
        def impurity(counts: np.ndarray) -> np.ndarray:
            return counts.sum(axis=-1) - (counts**2).sum(axis=-1) / counts.sum(axis=-1)

        class_counts, splits = one_hot.sum(axis=0), []
        for n_tried, feature in enumerate(self._random.permutation(len(self.gains))):
            if (
                class_counts.max() == len(one_hot)
                or splits
                and n_tried >= math.isqrt(len(self.gains))
            ):
                break
            order = np.argsort(vectors[:, feature])
            split_indices = np.flatnonzero(np.diff(vectors[order, feature]))
            if len(split_indices):
                left = one_hot[order].cumsum(axis=0)[split_indices]
                gains = (
                    impurity(class_counts)
                    - impurity(left)
                    - impurity(class_counts - left)
                )
                boundary_rows = order[split_indices[gains.argmax()] :][:2]
                splits.append(
                    (gains.max(), feature, vectors[boundary_rows, feature].mean())
                )
        if not splits:
            return class_counts / class_counts.sum()
        gain, feature, threshold = max(splits, key=lambda split: split[0])
        self.gains[feature] += gain
        left_mask = vectors[:, feature] <= threshold
        children = [
            self._grow(vectors[mask], one_hot[mask]) for mask in (left_mask, ~left_mask)
        ]
        return feature, threshold, children

    def shares(self, vector: np.ndarray) -> np.ndarray:
        """Return the class probabilities of the leaf that ``vector`` falls into."""
        node = self._root
        while isinstance(node, tuple):
            feature, threshold, children = node
            node = children[int(vector[feature] > threshold)]
        return node


def forest(vectors: np.ndarray, labels: np.ndarray, n_trees: int) -> list[DecisionTree]:
    """Fit a random forest. Labels must be zero-based."""
    return [
        DecisionTree(vectors, labels, np.random.default_rng(seed))
        for seed in range(n_trees)
    ]


def importances(vectors: np.ndarray, labels: np.ndarray, n_trees: int) -> np.ndarray:
    """Return each feature's normalised Gini importance, averaged over a random forest's trees."""
    return np.mean(
        [tree.gains / tree.gains.sum() for tree in forest(vectors, labels, n_trees)], 0
    )


def softmax(vectors: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return class probabilities; each row of ``coefficients`` is ``[intercept, *weights]``."""
    logits = coefficients[:, 0] + vectors @ coefficients[:, 1:].T
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_loss(
    vectors: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> float:
    """Return the total log loss plus an L2 penalty of half the sum of squared weights."""
    true_class_probs = softmax(vectors, coefficients)[np.arange(len(labels)), labels]
    return float(-np.log(true_class_probs).sum() + (coefficients[:, 1:] ** 2).sum() / 2)


def logistic(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the coefficients that minimise ``logistic_loss``, using damped Newton steps."""
    k = labels.max() + 1
    design = np.column_stack([np.ones(len(labels)), vectors])
    coefficients = np.zeros((k, design.shape[1]))
    penalty_mask = np.tile(np.arange(design.shape[1]) > 0, (k, 1))
    for _ in range(60):
        probs = softmax(vectors, coefficients)
        gradient = (probs - np.eye(k)[labels]).T @ design + penalty_mask * coefficients
        hessian = np.diag(penalty_mask.ravel() + 1e-9) + np.block(
            [
                [
                    (design.T * probs[:, a] * ((a == b) - probs[:, b])) @ design
                    for b in range(k)
                ]
                for a in range(k)
            ]
        )
        coefficients -= 0.5 * np.linalg.solve(hessian, gradient.ravel()).reshape(k, -1)
    return coefficients

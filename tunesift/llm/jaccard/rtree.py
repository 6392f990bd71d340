"""Set similarity join within a bounded-size tile, using an R-tree of count vectors.

Tokens are hashed into groups, and each set is represented by its vector of token counts per group
(Zhang, Wu, Wang and Xing, 2020). The sum of two vectors' element-wise minima is an upper bound on
the sets' intersection size. The same sum against the upper corner of a node's bounding box bounds
the overlap with every set in that node's subtree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FAN_OUT = 16
MIN_GROUPS, MAX_GROUPS = 64, 2048


class SimilarPair(NamedTuple):
    """The indices of two sets in a tile, with their intersection and union sizes."""

    left: int
    right: int
    shared: int
    union: int


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the count vector of each set.

    The number of groups scales with set size, because a tight bound needs few tokens per group.
    """
    num_groups = int(
        np.clip(np.median([len(tokens) for tokens in sets]), MIN_GROUPS, MAX_GROUPS)
    )
    points = np.array(
        [np.bincount(tokens % num_groups, minlength=num_groups) for tokens in sets]
    )
    return points.astype(np.min_scalar_type(points.max()))


def _packing_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return the top-down bulk-load order, splitting the widest dimension at node boundaries."""
    if len(indices) <= FAN_OUT:
        return indices
    coordinates = np.column_stack([sizes[indices] // 8, points[indices]])
    indices = indices[
        np.argsort(coordinates[:, np.ptp(coordinates, axis=0).argmax()], kind="stable")
    ]
    split_at = 1 << ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_packing_order(points, sizes, x) for x in np.split(indices, [split_at])]
    )


class CountTree:
    """A packed R-tree over the points at ``indices``. Each node stores its minimum set size."""

    def __init__(
        self, points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
    ) -> None:
        self.members = _packing_order(points, sizes, indices)
        self._levels = [(points[self.members], sizes[self.members])]
        while len(self._levels[0][0]) > FAN_OUT:
            corners, min_sizes = self._levels[0]
            offsets = np.arange(0, len(corners), FAN_OUT)
            level = np.maximum.reduceat(corners, offsets), np.minimum.reduceat(
                min_sizes, offsets
            )
            self._levels.insert(0, level)

    def search(
        self, point: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return the members in ``mask`` whose similarity upper bound meets ``threshold``."""
        size = point.sum(dtype=np.int64)
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            if len(corners) == len(self.members):
                nodes = nodes[mask[self.members[nodes]]]
            overlap = np.minimum(corners[nodes], point).sum(axis=1, dtype=np.int64)
            union = size + np.maximum(min_sizes[nodes], overlap) - overlap
            nodes = nodes[
                overlap * threshold.denominator >= union * threshold.numerator
            ]
        return self.members[nodes]


def join_tile(
    sets: Sequence[np.ndarray],
    is_indexed: np.ndarray,
    threshold: Fraction,
    labels: np.ndarray | None,
) -> Iterator[SimilarPair]:
    """Yield similar pairs between the indexed sets and the rest, or self-join if all are indexed.

    If component ``labels`` are given, only pairs that merge two components are yielded, so a group
    of near-duplicates needs one verification per member instead of one per pair.
    """
    if not is_indexed.any():
        return
    points = count_vectors(sets)
    sizes = np.array([len(tokens) for tokens in sets])
    tree = CountTree(points, sizes, np.flatnonzero(is_indexed))
    indices = np.arange(len(sets))
    for probe in indices[1:] if is_indexed.all() else indices[~is_indexed]:
        mask = indices < probe if is_indexed[probe] else is_indexed
        if labels is not None:
            mask = mask & (labels != labels[probe])
        for candidate in (
            tree.search(points[probe], threshold, mask) if mask.any() else ()
        ):
            if labels is not None and labels[candidate] == labels[probe]:
                continue
            query, other = sets[probe], sets[candidate]
            overlap = np.count_nonzero(
                query.take(query.searchsorted(other), mode="clip") == other
            )
            union = len(query) + len(other) - overlap
            if overlap * threshold.denominator >= union * threshold.numerator:
                yield SimilarPair(candidate, probe, overlap, union)
                if labels is not None:
                    labels = np.where(
                        labels == labels[probe], labels[candidate], labels
                    )

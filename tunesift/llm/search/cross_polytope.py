"""Cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function rotates a unit vector and returns the nearest signed axis. The random rotation is
approximated by three rounds of random sign flips and fast Hadamard transforms. A bucket id
concatenates enough hashes to fill the table's bits; the last hash may use a subset of the axes.
"""

from __future__ import annotations

import numpy as np


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row. Width must be a power of two."""
    num_rows, width = rows.shape
    columns, stride = rows.T.copy(), 1
    while stride < width:
        low, high = columns.reshape(
            width // (2 * stride), 2, stride * num_rows
        ).swapaxes(0, 1)
        low[:], high[:] = low + high, low - high
        stride *= 2
    return columns.T / np.sqrt(width)


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow and underflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class CrossPolytopeTables:
    """Hash functions for ``count`` LSH tables with ``2 ** bits`` buckets each."""

    def __init__(self, dimensions: int, bits: int, count: int, seed: int) -> None:
        self.width = 1 << max(dimensions - 1, 1).bit_length()
        self.buckets, self.count = 1 << bits, count
        num_full_hashes, extra_bits = divmod(bits, self.width.bit_length())
        self._axes = [self.width] * num_full_hashes + (
            [1 << (extra_bits - 1)] if extra_bits else []
        )
        shape = (count, len(self._axes), 3, self.width)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def nearest_buckets(
        self, vectors: np.ndarray, table: int, probes: int
    ) -> np.ndarray:
        """Return each vector's ``probes`` nearest buckets, starting with the one it hashes to."""
        unit_vectors = normalize_rows(vectors)
        buckets = np.zeros((len(unit_vectors), 1), np.int64)
        scores = np.zeros((len(unit_vectors), 1))
        for round_signs, num_axes in zip(self._signs[table], self._axes):
            rotated = unit_vectors
            for signs in round_signs:
                rotated = hadamard_transform(rotated * signs)
            projections = np.hstack([rotated[:, :num_axes], -rotated[:, :num_axes]])
            top_axes, axis_scores = _top_k_per_row(projections, probes)
            # Prune pairs: (i-th best prefix, j-th best axis) is dominated by i * j - 1 others.
            ranks = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(top_axes.shape[1]) + 1
            )
            prefix_idx, axis_idx = np.nonzero(ranks <= probes)
            top_idx, scores = _top_k_per_row(
                scores[:, prefix_idx] + axis_scores[:, axis_idx], probes
            )
            buckets = np.take_along_axis(
                buckets[:, prefix_idx] * 2 * num_axes + top_axes[:, axis_idx],
                top_idx,
                1,
            )
        return buckets


def _top_k_per_row(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``count`` largest entries, largest first."""
    if count == 1:
        indices = values.argmax(axis=1, keepdims=True)
    else:
        indices = np.argsort(-values, axis=1, kind="stable")[:, :count]
    return indices, np.take_along_axis(values, indices, 1)

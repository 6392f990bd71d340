"""Pairwise Euclidean distances between the rows of two matrices, computed in cache-sized chunks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Error bound for a squared distance computed by matrix product, relative to the two squared norms.
ROUNDING_TOLERANCE = 5e-14

# Large target sets are processed in tiles of this many rows.
TILE_ROWS = 512

# A column is sparse if its non-zero fraction is below this, as most indicator columns are.
SPARSE_COLUMN_FRACTION = 0.1

_CHUNK_CELLS = 1 << 18
_TILE_CHUNK_BYTES = 1 << 19

# float32 needs squared norms in this range and squared distances of at least this ratio to them.
_FLOAT32_SAFE_RANGE = (1e-30, 1e30)
_CLOSE_DISTANCE_RATIO = 0.005


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector along the last axis."""
    return np.einsum("...d,...d->...", vectors, vectors)


class Distances:
    """Squared distances to fixed targets, shifted by ``offset`` and then multiplied by ``scale``.

    The rounding tolerance is subtracted, so no result exceeds the true value: identical vectors
    give 0 or slightly less, and a point exactly on a radius counts as inside it.
    """

    def __init__(
        self,
        targets: np.ndarray,
        offset: np.ndarray | float = 0.0,
        scale: np.ndarray | float = 1.0,
    ):
        norms = (1 - ROUNDING_TOLERANCE) * squared_norms(targets) + offset
        self._right = np.vstack([-2 * targets.T, np.ones(len(targets)), norms]) * scale
        self._step = max(_CHUNK_CELLS // len(targets), 32)

    def pieces(self, vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (vector slice, squared distances) per chunk, overwriting the previous result."""
        norms = (1 - ROUNDING_TOLERANCE) * squared_norms(vectors)
        left = np.column_stack([vectors, norms, np.ones(len(vectors))])
        results = np.empty((min(self._step, len(vectors)), self._right.shape[1]))
        for start in range(0, len(vectors), self._step):
            rows = slice(start, min(start + self._step, len(vectors)))
            yield rows, np.matmul(
                left[rows], self._right, out=results[: rows.stop - start]
            )


def row_minima(matrix: np.ndarray) -> np.ndarray:
    """Return each row's minimum, using ``argmin`` because it is faster than ``min`` on short rows."""
    return matrix[np.arange(len(matrix)), matrix.argmin(axis=1)]


def tile_order(vectors: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return a row order that reduces the number of columns ``TiledDistances`` must multiply.

    Vectors with a non-zero sparse column come last. Both groups are sorted by ``keys``, then by
    sparsity pattern.
    """
    is_nonzero = vectors != 0
    densities = is_nonzero.mean(axis=0)
    patterns = np.packbits(is_nonzero[:, np.argsort(densities)], axis=1)
    return np.lexsort(
        (
            *patterns.T[::-1],
            *keys[::-1],
            is_nonzero[:, densities < SPARSE_COLUMN_FRACTION].any(axis=1),
        )
    )


class TiledDistances:
    """A tiled variant of ``Distances`` for target sets that do not fit in the CPU cache.

    Each tile skips the columns that are zero in all its targets.
    """

    def __init__(self, targets: np.ndarray):
        # Merge a single leftover target into the last tile.
        boundaries = [*range(0, max(len(targets) - 1, 1), TILE_ROWS), len(targets)]
        self.spans = [slice(*bounds) for bounds in pairwise(boundaries)]
        self._factors = [self._factor(targets[span]) for span in self.spans]

    def _factor(self, targets: np.ndarray) -> tuple[list[int], np.ndarray]:
        norms = (1 - ROUNDING_TOLERANCE) * squared_norms(targets)
        right = np.vstack([-2 * targets.T, np.ones(len(targets)), norms])
        active_cols = np.flatnonzero(right.any(axis=1))
        return active_cols.tolist(), np.ascontiguousarray(right[active_cols])

    def pieces(
        self, vectors: np.ndarray, triangular: bool = False
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield (vector slice, target slice, squared distances), overwriting the previous result.

        With ``triangular``, the vectors must be the targets, and each tile is compared only with
        itself and earlier tiles.
        """
        norms = (1 - ROUNDING_TOLERANCE) * squared_norms(vectors)
        augmented = np.column_stack([vectors, norms, np.ones(len(vectors))])
        step = _TILE_CHUNK_BYTES // (8 * TILE_ROWS)
        buffer = np.empty(step * (TILE_ROWS + 1))
        cached_cols = None
        for span, (active_cols, right) in zip(self.spans, self._factors):
            if active_cols != cached_cols:
                left = augmented.take(active_cols, axis=1)
                cached_cols = active_cols
            results = buffer[: step * right.shape[1]].reshape(step, -1)
            boundaries = (0, span.start, span.stop) if triangular else (0, len(vectors))
            for first, stop in pairwise(boundaries):
                for start in range(first, stop, step):
                    rows = slice(start, min(start + step, stop))
                    yield rows, span, np.matmul(
                        left[rows], right, out=results[: rows.stop - start]
                    )


class Float32TiledDistances:
    """An unbiased float32 variant of ``TiledDistances`` for results that are averaged.

    Vectors close enough to a target for rounding error to matter are recomputed in float64.
    """

    def __init__(self, targets: np.ndarray):
        self._tiles = []
        for start in range(0, len(targets), TILE_ROWS):
            tile = targets[start : start + TILE_ROWS]
            right = np.vstack(
                [
                    -2 * tile.T,
                    np.ones(len(tile)),
                    (1 - ROUNDING_TOLERANCE) * squared_norms(tile),
                ]
            )
            active_cols = np.flatnonzero(right.any(axis=1)).tolist()
            self._tiles.append(
                (slice(start, start + len(tile)), active_cols, right[active_cols])
            )

    def pieces(self, vectors: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield (vector slice, target slice, squared distances); distances are never negative."""
        norms = (1 - ROUNDING_TOLERANCE) * squared_norms(vectors)
        augmented = np.column_stack([vectors, norms, np.ones(len(norms))])
        thresholds = _CLOSE_DISTANCE_RATIO * norms
        step = _TILE_CHUNK_BYTES // (8 * TILE_ROWS)
        cached_cols = None
        buffer = np.empty(step * TILE_ROWS, np.float32)
        for span, active_cols, right in self._tiles:
            if active_cols != cached_cols:
                left = augmented.take(active_cols, axis=1)
                cached_cols = active_cols
                left_f32 = left.astype(np.float32)
            right_f32 = np.ascontiguousarray(right, np.float32)
            results = buffer[: step * right.shape[1]].reshape(step, -1)
            for start in range(0, len(vectors), step):
                rows = slice(start, min(start + step, len(vectors)))
                sq_distances = results[: rows.stop - start]
                np.matmul(left_f32[rows], right_f32, out=sq_distances)
                if sq_distances.min() < thresholds[rows].max():
                    close_rows = np.flatnonzero(
                        row_minima(sq_distances) < thresholds[rows]
                    )
                    sq_distances[close_rows] = np.maximum(
                        left[start + close_rows] @ right, 0.0
                    )
                yield rows, span, sq_distances


def is_float32_safe(vectors: np.ndarray) -> bool:
    """Return whether products of these vectors neither overflow nor underflow in float32."""
    norms, (lower, upper) = squared_norms(vectors), _FLOAT32_SAFE_RANGE
    return bool(np.all((norms == 0) | ((lower < norms) & (norms < upper))))


def tie_break_offsets(centres: np.ndarray) -> np.ndarray:
    """Return per-centre offsets just above the rounding error, to break ties deterministically."""
    norms = squared_norms(centres)
    return (
        20
        * ROUNDING_TOLERANCE
        * norms.mean(axis=-1, keepdims=True)
        * np.arange(norms.shape[-1])
    )


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre (lowest index on a tie).

    ``centres`` is a matrix or a stack of matrices. A stack gives one index column per matrix.
    """
    *stack_shape, k, n_features = centres.shape
    offsets = tie_break_offsets(centres)
    nearest = np.empty((len(vectors), *stack_shape), dtype=np.int64)
    for rows, sq_distances in Distances(
        centres.reshape(-1, n_features), offsets.ravel()
    ).pieces(vectors):
        nearest[rows] = sq_distances.reshape(-1, *stack_shape, k).argmin(axis=-1)
    return nearest


def hash_uniform(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash each id to a pseudo-random number in (0, 1) determined only by the id and ``seed``."""
    # The constants come from the SplitMix64 generator.
    bits = ids.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (((bits ^ bits >> 31) >> 12) + 0.5) / 2.0**52

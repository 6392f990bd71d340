"""Small vector datasets covering edge cases for clustering algorithms."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tunesift.session import create_small_dataframe


def blobs(
    sizes=(120, 80, 40), outliers: int = 8, spread: float = 6.0, seed: int = 0
) -> np.ndarray:
    """Generate five-dimensional Gaussian blobs with outliers, in random order."""
    rng = np.random.default_rng(seed)
    clusters = [rng.normal(rng.normal(0, spread, 5), 1, (size, 5)) for size in sizes]
    return rng.permutation(
        np.vstack([*clusters, rng.normal(0, 4 * spread, (outliers, 5))])
    )


def with_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Add duplicates so that one vector makes up about a third of the rows and a few occur twice."""
    duplicates = np.repeat(vectors[:1], len(vectors) // 2, axis=0)
    return np.random.default_rng(1).permutation(
        np.vstack([vectors, duplicates, vectors[5:15]])
    )


def lattice() -> np.ndarray:
    """Sample most of a unit grid to get tied distances, many exactly on a radius boundary."""
    grid = np.array(list(product(range(7), range(6), range(4))), dtype=float)
    return np.random.default_rng(2).permutation(grid)[:130]


def with_one_hot_features(vectors: np.ndarray) -> np.ndarray:
    """Append a one-hot encoded categorical feature with one common and nine rare levels."""
    levels = np.random.default_rng(3).choice(10, len(vectors), p=[0.82] + [0.02] * 9)
    return np.column_stack([vectors, np.eye(10)[levels]])


DATASETS = {
    "blobs": blobs(),
    "copies": with_duplicates(blobs()),
    "lattice": lattice(),
    "all equal": np.full((12, 3), 0.1),
    "two rows": np.array([[0.0, 1.0], [1.0, 1.0]]),
    "one row": np.array([[0.5, 2.0]]),
}


def make_row_ids(count: int) -> np.ndarray:
    """Return ascending, non-contiguous ids, some negative and most beyond the 32-bit range."""
    return (np.arange(count) - 3) * 2**33


def vector_table(spark: SparkSession, vectors: np.ndarray, labels=None) -> DataFrame:
    """Build a ``row_id``/``features`` DataFrame; optional ``labels`` has one sequence per labelling."""
    columns = [make_row_ids(len(vectors)), vectors]
    schema = "row_id long, features array<double>"
    if labels is not None:
        columns = [*columns, np.transpose(labels).tolist()]
        schema = f"{schema}, labels array<int>"
    return create_small_dataframe(spark, zip(*columns), schema)


def collect_ordered_column(df: DataFrame, column: str) -> np.ndarray:
    """Collect a column into an array, ordered by ``row_id``."""
    return np.array(
        [row[column] for row in sorted(df.collect(), key=lambda row: row.row_id)]
    )

"""Tests for k-means, k-medoids, X-means, assignment to stored centres and PCA."""

import numpy as np
import pytest

from tests.support import brute
from tests.support.compare import assert_rows_equal
from tests.support.vectors import DATASETS, blobs, make_row_ids, vector_table
from tunesift.operators.clustering import batches
from tunesift.operators.clustering.assignment import assign_to_centres
from tunesift.operators.clustering.kmedoids import kmedoids
from tunesift.operators.clustering.points import Points
from tunesift.operators.clustering.xmeans import xmeans
from tunesift.session import create_small_dataframe


def _make_points(spark, vectors):
    return Points.from_rows(vector_table(spark, vectors))


def _assert_fit_matches_vectors(fit, vectors):
    """Assert that cluster sizes and SSE match nearest-centre assignment, and return the labels."""
    distances = brute.pairwise_distances(vectors, fit.centres)
    labels = distances.round(10).argmin(axis=1)
    assert fit.sizes.tolist() == np.bincount(labels).tolist()
    assert fit.sse == pytest.approx((distances.min(axis=1) ** 2).sum(), abs=1e-8)
    return labels


@pytest.mark.parametrize("shape", ["blobs", "copies", "lattice"])
def test_medoids_are_near_optimal_within_clusters(spark, shape):
    vectors = DATASETS[shape]
    squared_distances = brute.pairwise_distances(vectors, vectors) ** 2
    for k, medoids in kmedoids(
        _make_points(spark, vectors), [2, 5, 10], seed=1
    ).items():
        medoid_indices = np.searchsorted(make_row_ids(len(vectors)), medoids.ids)
        assert (
            medoid_indices.tolist() == sorted(set(medoid_indices))
            and len(medoid_indices) == k
        )
        assert np.array_equal(vectors[medoid_indices], medoids.fit.centres)
        labels = _assert_fit_matches_vectors(medoids.fit, vectors)
        members = [np.flatnonzero(labels == cluster) for cluster in range(k)]
        best_sse = sum(
            squared_distances[np.ix_(idx, idx)].sum(axis=1).min() for idx in members
        )
        assert best_sse >= 0.999 * medoids.fit.sse


@pytest.mark.parametrize(("n_blobs", "expected"), [(1, 2), (5, 5), (14, 10)])
def test_xmeans_finds_cluster_count_within_bounds(spark, n_blobs, expected):
    vectors = blobs([300] * n_blobs, outliers=0, spread=25)
    fit = xmeans(_make_points(spark, vectors), seed=1)
    labels = _assert_fit_matches_vectors(fit, vectors)
    assert len(fit.centres) == expected
    assert labels.tolist() == brute.relabel_by_first_occurrence(labels).tolist()
    assert fit.sse <= 1.001 * brute.sse(vectors, labels)


def test_xmeans_keeps_identical_vectors_in_one_cluster(spark):
    fit = xmeans(_make_points(spark, DATASETS["all equal"]), seed=1)
    assert (fit.sizes.tolist(), fit.sse) == ([12], 0.0)


@pytest.mark.parametrize("block_rows", [3, 100])
def test_assigns_nearest_centre_and_breaks_ties_by_lowest_cluster_id(spark, block_rows):
    vectors = DATASETS["lattice"]
    cluster_ids = np.arange(10) * 3
    centres = vectors[:10]
    centres_df = create_small_dataframe(
        spark,
        zip(cluster_ids[::-1], centres[::-1]),
        "cluster_no int, centre array<double>",
    )
    distances = brute.pairwise_distances(vectors, centres)
    assert_rows_equal(
        assign_to_centres(vector_table(spark, vectors), centres_df, block_rows),
        list(
            zip(
                make_row_ids(len(vectors)),
                cluster_ids[distances.argmin(axis=1)],
                distances.min(axis=1),
            )
        ),
    )


def test_fold_tree_reduces_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 3)
    df = spark.range(1000, numPartitions=20).filter("id < 700")
    assert batches.fold(df, lambda batch: batch["id"].sum(), np.add) == sum(range(700))

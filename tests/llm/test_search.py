"""Tests for approximate and exact vector search against a brute-force baseline."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import stored
from tests.support.compare import assert_matches_sql
from tunesift.llm.queries import approximate_neighbours, exact_top_scores
from tunesift.llm.search import maxscore, neighbours
from tunesift.llm.search.cross_polytope import CrossPolytopeTables, hadamard_transform
from tunesift.llm.search.maxscore import InvertedIndex, quantize_vectors, top_k
from tunesift.llm.search.maxscore_sql import EXACT_TOP_SCORES
from tunesift.llm.search.neighbours import nearest_neighbours
from tunesift.llm.search.vectors import select_valid_vectors
from tunesift.session import create_small_dataframe

INVALID_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [1.0]),
]


def _make_vectors(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return select_valid_vectors(
        df.selectExpr("*", "0 AS id", "0 AS vector", "0 AS score")
    )


def _brute_force_top_k(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    top_hits = {}
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
        top_hits[query_id] = [(ids[i], scores[i]) for i in order[:k]]
    return top_hits


def _neighbours_by_query(hits_df):
    hits_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(hits_df.collect()):
        hits_by_query[query_id].append((vec_id, score))
        assert rank == len(hits_by_query[query_id])
    return hits_by_query


def _recall(actual, expected):
    return np.mean(
        [
            len(set(actual[query_id]) & set(hits)) / len(hits)
            for query_id, hits in expected.items()
        ]
    )


def test_hadamard_transform_matches_sylvester_matrix():
    matrix = np.kron(np.kron([[1, 1], [1, -1]], [[1, 1], [1, -1]]), [[1, 1], [1, -1]])
    assert np.allclose(hadamard_transform(np.eye(8)), matrix / math.sqrt(8))


def test_probe_sequence_covers_all_buckets_and_is_scale_invariant():
    tables = CrossPolytopeTables(30, 9, 1, 0)
    vectors = np.random.default_rng(0).normal(size=(20, 32))
    all_buckets = tables.nearest_buckets(vectors, 0, 512)
    assert (np.sort(all_buckets) == np.arange(512)).all()
    for probes in (1, 9):
        assert (
            tables.nearest_buckets(vectors * 1e30, 0, probes) == all_buckets[:, :probes]
        ).all()


def test_approximate_query_meets_recall_target_with_exact_scores(spark, large_dir):
    vectors = dict(stored(large_dir, "embeddings", ["vec_id", "embedding"]))
    expected = _brute_force_top_k(vectors, [x for x in vectors if x % 20 == 0], 20)
    actual = _neighbours_by_query(approximate_neighbours(spark, large_dir))
    assert actual.keys() == expected.keys() and all(
        len(hits) == 20 for hits in actual.values()
    )
    assert _recall(actual, expected) >= 0.9


def test_recall_holds_with_varying_norms_duplicates_and_skewed_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 100)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 50)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.4, (1500, 1))
    matrix[:400], matrix[400:700] = matrix[0], matrix[400] + rng.normal(
        0, 0.05, (300, 12)
    )
    vectors = dict(enumerate(matrix.tolist()))
    df = _make_vectors(spark, vectors.items())
    settings = neighbours.SearchSettings(calibration_queries=100)
    actual = _neighbours_by_query(
        nearest_neighbours(df, df.filter("id % 4 = 0"), 10, settings)
    )
    assert _recall(actual, _brute_force_top_k(vectors, range(0, 1500, 4), 10)) >= 0.9


def test_large_k_returns_all_candidates_and_ignores_invalid_rows(spark):
    vectors = {
        0: [1.0, 0.0],
        1: [-1.0, 0.0],
        2: [0.0, 2.0],
        3: [0.0, -2.0],
        4: [3.0, 0.0],
    }
    edge_case_rows = [(1, [-1.0, 0.0]), (4, [3.0]), (5, [0.0, 0.0]), (6, [])]
    df = _make_vectors(spark, [*vectors.items(), *edge_case_rows, *INVALID_ROWS])
    assert _neighbours_by_query(nearest_neighbours(df, df, 20)) == _brute_force_top_k(
        vectors, vectors, 20
    )


def test_empty_input_returns_no_hits(spark):
    df = _make_vectors(spark, INVALID_ROWS)
    assert nearest_neighbours(df, df, 3).collect() == []
    assert (
        top_k(quantize_vectors(df, 256), quantize_vectors(df, 256), 3).collect() == []
    )


@pytest.mark.parametrize(("density", "lowest"), [(0.05, 1), (0.3, -9), (1.0, -2)])
def test_maxscore_matches_brute_force_on_sparse_and_signed_weights(density, lowest):
    rng = np.random.default_rng(2)
    matrix = rng.integers(lowest, 10, (300, 40)) * (rng.random((300, 40)) < density)
    terms = [np.flatnonzero(row) for row in matrix]
    weights = [row[row != 0] for row in matrix]
    shard = InvertedIndex(
        pa.table({"id": np.arange(300), "terms": terms, "weights": weights})
    )
    for query_id, expected in _brute_force_top_k(
        dict(enumerate(matrix)), range(300), 7
    ).items():
        assert (
            list(zip(*shard.search(terms[query_id], weights[query_id], 7, query_id)))
            == expected
        )


def test_shard_merge_handles_ties_zero_vectors_and_invalid_rows(spark, monkeypatch):
    monkeypatch.setattr(maxscore, "SHARD_POSTINGS", 200)
    monkeypatch.setattr(maxscore, "BLOCK_QUERIES", 20)
    matrix = np.random.default_rng(3).normal(size=(240, 4))
    matrix[:80], matrix[81] = matrix[0], 0.0
    df = quantize_vectors(
        _make_vectors(spark, [*enumerate(matrix.tolist()), *INVALID_ROWS]), 2
    )
    expected = _brute_force_top_k(
        dict(enumerate(np.floor(2 * matrix))), range(0, 240, 3), 5
    )
    assert _neighbours_by_query(top_k(df, df.filter(col("id") % 3 == 0), 5)) == expected


def test_exact_query_matches_brute_force(spark, large_dir):
    rows = stored(large_dir, "embeddings", ["vec_id", "embedding"])
    vectors = {vec_id: np.floor(256 * np.array(vector)) for vec_id, vector in rows}
    expected = _brute_force_top_k(vectors, [x for x in vectors if x % 50 == 0], 5)
    assert _neighbours_by_query(exact_top_scores(spark, large_dir)) == expected


def test_exact_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(exact_top_scores(spark, small_dir), EXACT_TOP_SCORES, small_dir)

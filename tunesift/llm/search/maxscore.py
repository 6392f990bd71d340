"""Exact top-k search over an inverted index with MaxScore (Turtle and Flood, 1995).

Rows and queries are sparse integer vectors: an ``id``, distinct ``terms`` and their ``weights``,
which may be negative. Rows are partitioned into shards of bounded size. Each shard is indexed and
searched with blocks of queries, and the per-shard top hits are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, floor, lit, size, transform, when

from tunesift.llm.search.vectors import (
    HITS_SCHEMA,
    top_k_hits,
    search_block_pairs,
    cap_duplicate_vectors,
)

SHARD_POSTINGS = 1_500_000
BLOCK_QUERIES = 512


def quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Convert dense vectors to sparse, with position as term and ``floor(scale * x)`` as weight."""
    weights = transform("vector", lambda x: floor(x.cast("double") * scale))
    positions = transform("dense", lambda weight, position: when(weight != 0, position))
    return vectors.withColumn("dense", weights).select(
        "id",
        array_compact(positions).alias("terms"),
        F.filter("dense", lambda weight: weight != 0).alias("weights"),
    )


class InvertedIndex:
    """An inverted index that maps each term to a posting list of sorted rows and their weights."""

    def __init__(self, rows: pa.Table) -> None:
        self.ids = rows["id"].to_numpy()
        terms = pc.list_flatten(rows["terms"]).to_numpy()
        order = np.argsort(terms, kind="stable")
        self._rows = pc.list_parent_indices(rows["terms"]).to_numpy()[order]
        self._weights = (
            pc.list_flatten(rows["weights"]).to_numpy().astype(np.int64)[order]
        )
        self._terms, starts = np.unique(terms[order], return_index=True)
        self._lowest = np.minimum.reduceat(self._weights, starts)
        self._highest = np.maximum.reduceat(self._weights, starts)
        self._starts = np.append(starts, len(terms))

    def _postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        term_slice = slice(self._starts[term], self._starts[term + 1])
        return self._rows[term_slice], self._weights[term_slice]

    def _traverse(
        self, terms: np.ndarray, query_weights: np.ndarray, scores: np.ndarray
    ) -> None:
        for term, query_weight in zip(terms, query_weights):
            rows, weights = self._postings(term)
            np.add.at(scores, rows, query_weight * weights)

    def _probe(self, term: int, candidates: np.ndarray) -> np.ndarray:
        rows, weights = self._postings(term)
        indices = np.minimum(rows.searchsorted(candidates), len(rows) - 1)
        return weights[indices] * (rows[indices] == candidates)

    def _by_bound(
        self, terms: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort the query's indexed terms by descending score upper bound.

        Returns the term indices, their query weights and the suffix sums of the upper bounds.
        """
        _, terms, matched_idx = np.intersect1d(self._terms, terms, return_indices=True)
        query_weights = query_weights[matched_idx].astype(np.int64)
        weight_ranges = np.stack([self._lowest[terms], self._highest[terms]])
        if (
            np.abs(weight_ranges * query_weights.astype(float)).max(axis=0).sum()
            >= 2.0**62
        ):
            raise OverflowError("scores would not fit in 64 bits; use a smaller scale")
        upper_bounds = (weight_ranges * query_weights).max(axis=0, initial=0)
        order = np.argsort(-upper_bounds, kind="stable")
        suffix_bounds = np.append(np.cumsum(upper_bounds[order][::-1])[::-1], 0)
        return terms[order], query_weights[order], suffix_bounds

    def search(
        self, terms: np.ndarray, query_weights: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` rows other than ``exclude_id``."""
        terms, query_weights, suffix_bounds = self._by_bound(terms, query_weights)
        partial_scores = np.zeros(len(self.ids), np.int64)
        candidates = np.flatnonzero(self.ids != exclude_id)

        # Seed the pruning threshold by fully scoring the top rows for the highest-impact terms.
        num_seed_terms = np.count_nonzero(2 * suffix_bounds > suffix_bounds[0])
        self._traverse(
            terms[:num_seed_terms], query_weights[:num_seed_terms], partial_scores
        )
        threshold = np.iinfo(np.int64).min
        if len(candidates) >= 4 * k:
            seed_rows = candidates[
                np.argpartition(partial_scores[candidates], -4 * k)[-4 * k :]
            ]
            remaining = zip(terms[num_seed_terms:], query_weights[num_seed_terms:])
            full_scores = partial_scores[seed_rows] + sum(
                x * self._probe(term, seed_rows) for term, x in remaining
            )
            threshold = np.sort(full_scores)[-k]

        # Terms past this cutoff are non-essential: their bounds sum to less than the threshold.
        num_essential = max(
            num_seed_terms, np.count_nonzero(suffix_bounds[:-1] >= threshold)
        )
        self._traverse(
            terms[num_seed_terms:num_essential],
            query_weights[num_seed_terms:num_essential],
            partial_scores,
        )
        scores = partial_scores[candidates]
        for term, query_weight, bound in zip(
            terms[num_essential:],
            query_weights[num_essential:],
            suffix_bounds[num_essential:],
        ):
            competitive = np.flatnonzero(scores + bound >= threshold)
            candidates = candidates[competitive]
            scores = scores[competitive] + query_weight * self._probe(term, candidates)

        top_idx = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[top_idx]], scores[top_idx]


def top_k(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` rows by inner product.

    The result has the columns ``query_id``, ``rank``, ``vec_id`` and ``score``. The row with the
    query's own id is excluded, ties go to the smaller id, and rows sharing no term with the query
    score 0. If there are fewer than ``k`` rows, all are returned. Raises an error if the weights
    are large enough that a score could overflow.
    """
    num_postings = rows.agg(F.sum(size("terms") + 1)).first()[0] or 1
    num_shards = math.ceil(num_postings / SHARD_POSTINGS)
    num_blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def search_shard(shard_rows: pa.Table, query_block: pa.Table) -> pa.Table:
        index = InvertedIndex(shard_rows)
        hits = [np.empty((3, 0), np.int64)]
        for query_id, terms, weights in zip(
            query_block["id"].to_numpy(), query_block["terms"], query_block["weights"]
        ):
            query = terms.values.to_numpy(), weights.values.to_numpy()
            ids, scores = index.search(*query, k, query_id)
            hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    index_df = cap_duplicate_vectors(rows.select("id", "terms", "weights"), k)
    query_df = queries.select("id", "terms", "weights")
    block_counts = lit(num_shards), lit(num_blocks)
    return top_k_hits(
        search_block_pairs(
            index_df,
            query_df,
            [],
            *block_counts,
            search_shard,
            HITS_SCHEMA.format("long"),
        ),
        k,
    )

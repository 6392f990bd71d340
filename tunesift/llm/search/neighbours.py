"""Approximate nearest neighbour search with multiprobe cross-polytope LSH.

Every row is stored in one bucket per table. A query first probes its own buckets to get a score
threshold, then probes the next nearest buckets for candidates that reach it. All candidates are
scored exactly. The number of probes needed depends on the data, so it is calibrated beforehand
against a brute-force search on a bounded sample of the queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exists,
    explode,
    lit,
    size,
    xxhash64,
)

from tunesift.llm.search.cross_polytope import CrossPolytopeTables
from tunesift.llm.search.vectors import (
    HITS_SCHEMA,
    as_matrix,
    top_k_hits,
    search_block_pairs,
    cap_duplicate_vectors,
)
from tunesift.operators.joins import lookup_join
from tunesift.storage import stage

logger = logging.getLogger(__name__)

BUCKET_ROWS = 400
MIN_BITS = 5
# Oversized buckets are searched in tiles of this many rows by this many queries.
TILE_ROWS = 2048
TILE_QUERIES = 1024

_HITS_SCHEMA = HITS_SCHEMA.format("double")


@dataclass(frozen=True)
class SearchSettings:
    """LSH settings. The target ``recall`` is measured on ``calibration_queries`` sampled queries."""

    tables: int = 8
    recall: float = 0.96
    calibration_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product.

    The result has the columns ``query_id``, ``rank``, ``vec_id`` and ``score``. Both inputs must
    come from ``select_valid_vectors``. Zero vectors are ignored, the row with the query's own id is
    excluded, and ties go to the smaller id. A query whose buckets contain fewer than ``k`` rows
    falls back to a full scan, so it gets ``k`` hits, or all available rows if there are fewer.
    """
    is_nonzero = exists("vector", lambda x: x != 0)
    rows = stage(
        cap_duplicate_vectors(rows.select("id", "vector").filter(is_nonzero), k)
    )
    queries = stage(queries.select("id", "vector").filter(is_nonzero))
    dimensions = rows.union(queries).agg(F.max(size("vector"))).first()[0] or 1
    num_rows = max(rows.count(), 1)
    bits = max(MIN_BITS, round(math.log2(num_rows / BUCKET_ROWS)))
    index = _BucketIndex(
        rows, CrossPolytopeTables(dimensions, bits, settings.tables, settings.seed), k
    )
    probes = index.calibrate(queries, settings)

    initial_hits = stage(
        index.best(index.probe(_with_score_thresholds(queries, None, k), 0, 1))
    )
    multiprobe_hits = index.probe(
        _with_score_thresholds(queries, initial_hits, k), 1, probes
    )
    hits = stage(index.best(multiprobe_hits, initial_hits))
    fallback_queries = queries.join(_kth_scores(hits, k), "id", "anti")
    return (
        hits
        if fallback_queries.isEmpty()
        else index.best(index.scan(fallback_queries), hits)
    )


def _kth_scores(hits: DataFrame, k: int) -> DataFrame:
    return hits.filter(col("rank") == k).select("query_id", "score").toDF("id", "floor")


def _with_score_thresholds(
    queries: DataFrame, hits: DataFrame | None, k: int
) -> DataFrame:
    """Add ``floor``, the minimum score for new candidates: the ``k``-th best score so far."""
    if hits is None:
        return queries.withColumn("floor", lit(-math.inf))
    return queries.join(_kth_scores(hits, k), "id", "left").fillna(-math.inf, "floor")


class _BucketIndex:
    """An LSH index of rows keyed by ``cell``, which identifies a (table, bucket) pair."""

    def __init__(self, rows: DataFrame, tables: CrossPolytopeTables, k: int) -> None:
        self._rows = rows
        self._tables = tables
        self._k = k
        self._entries = _explode_buckets(stage(_with_probe_buckets(rows, tables, 0, 1)))

    def best(
        self, hits: DataFrame, previous_hits: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate hits across tables and search passes, and return each query's top ``k``."""
        hits = hits if previous_hits is None else hits.union(previous_hits.drop("rank"))
        return top_k_hits(hits.distinct(), self._k)

    def probe(self, queries: DataFrame, start: int, stop: int) -> DataFrame:
        """Search the buckets at positions ``[start, stop)`` of each query's probe sequence."""
        query_buckets = _explode_buckets(
            stage(_with_probe_buckets(queries, self._tables, start, stop))
        )
        num_row_blocks = ceil(count("*") / TILE_ROWS).alias("row_parts")
        num_query_blocks = ceil(count("*") / TILE_QUERIES).alias("query_parts")
        block_counts = stage(
            self._entries.groupBy("cell")
            .agg(num_row_blocks)
            .join(query_buckets.groupBy("cell").agg(num_query_blocks), "cell")
        )
        sides = [
            lookup_join(side, block_counts, ["cell"], salt_by="id", how="inner")
            for side in (self._entries, query_buckets)
        ]
        return self._rerank(*sides, ["cell"])

    def scan(self, queries: DataFrame) -> DataFrame:
        """Search all rows by brute force."""
        block_counts = {
            "row_parts": lit(self._rows.count() // TILE_ROWS + 1),
            "query_parts": lit(queries.count() // TILE_QUERIES + 1),
        }
        queries = _with_score_thresholds(queries, None, self._k)
        return self._rerank(
            self._rows.withColumns(block_counts), queries.withColumns(block_counts), []
        )

    def _rerank(
        self, rows: DataFrame, queries: DataFrame, within: list[str]
    ) -> DataFrame:
        width, k = self._tables.width, self._k

        def search_tile(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
            return _exact_top_k(row_block, query_block, width, k)

        block_counts = col("row_parts"), col("query_parts")
        return search_block_pairs(
            rows, queries, within, *block_counts, search_tile, _HITS_SCHEMA
        )

    def calibrate(self, queries: DataFrame, settings: SearchSettings) -> int:
        """Return the number of probes per table needed to reach the target recall on a sample."""
        sample_hash = xxhash64("id", lit(settings.seed))
        sample = stage(
            queries.orderBy(sample_hash, "id").limit(settings.calibration_queries)
        )
        ground_truth = self.best(self.scan(sample)).join(
            sample.toDF("query_id", "query"), "query_id"
        )
        pairs = self._rows.join(
            broadcast(ground_truth), col("id") == col("vec_id")
        ).toArrow()
        if not len(pairs):
            return 1
        tables, probes = self._tables, 1
        query_vectors, neighbours = (
            as_matrix(pairs[name], tables.width) for name in ("query", "vector")
        )
        query_vectors, query_idx = np.unique(query_vectors, axis=0, return_inverse=True)
        neighbour_buckets = [
            tables.nearest_buckets(neighbours, table, 1)
            for table in range(tables.count)
        ]
        while True:
            found = np.zeros(len(neighbours), bool)
            for table, buckets in enumerate(neighbour_buckets):
                found |= (
                    tables.nearest_buckets(query_vectors, table, probes)[query_idx]
                    == buckets
                ).any(axis=1)
            if found.mean() >= settings.recall or probes == tables.buckets:
                logger.info(
                    "%d of %d buckets: recall %.3f",
                    probes,
                    tables.buckets,
                    found.mean(),
                )
                return probes
            probes = min(math.ceil(1.2 * probes), tables.buckets)


def _with_probe_buckets(
    df: DataFrame, tables: CrossPolytopeTables, start: int, stop: int
) -> DataFrame:
    """Add ``cells``: positions ``[start, stop)`` of each vector's probe sequence in every table."""
    batch_size = max(1, min(TILE_ROWS, 2**18 // stop))

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for batch in pa.table(input_batch).to_batches(batch_size):
                vectors = as_matrix(batch["vector"], tables.width)
                cells = [
                    table * tables.buckets
                    + tables.nearest_buckets(vectors, table, stop)[:, start:]
                    for table in range(tables.count)
                ]
                column = pa.array(list(np.hstack(cells)), pa.list_(pa.int64()))
                yield batch.append_column("cells", column)

    return df.mapInArrow(hash_batches, f"{df.schema.toDDL()}, cells array<long>")


def _explode_buckets(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", explode("cells")).drop("cells")


def _exact_top_k(rows: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top ``k`` rows in a tile that reach its score threshold.

    A matrix product selects the candidates, allowing for rounding error. Their scores are then
    recomputed in component order, so a pair gets the same score in every tile.
    """
    row_ids = rows["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    row_vectors = as_matrix(rows["vector"], width)
    query_vectors = as_matrix(queries["vector"], width)
    not_self = query_ids[:, None] != row_ids
    approx_scores = np.where(not_self, query_vectors @ row_vectors.T, -np.inf)
    thresholds = queries["floor"].to_numpy()
    if len(row_ids) > k:
        thresholds = np.maximum(
            thresholds, np.partition(approx_scores, -k, axis=1)[:, -k]
        )
    tolerance = (
        1e-15
        * width
        * np.abs(query_vectors).sum(axis=1)
        * np.abs(row_vectors).max(initial=0)
    )
    query_idx, row_idx = np.nonzero(
        not_self & (approx_scores >= (thresholds - tolerance)[:, None])
    )

    scores = np.zeros(len(query_idx))
    for query_component, row_component in zip(query_vectors.T, row_vectors.T):
        scores += query_component[query_idx] * row_component[row_idx]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_idx = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
    columns = [
        query_ids[query_idx[top_idx]],
        row_ids[row_idx[top_idx]],
        scores[top_idx],
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score"])

"""Shared helpers for exact and approximate search: filtering, tiling and merging partial results.

Vector tables have the columns ``id`` and ``vector``. Shorter vectors are treated as zero-padded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tunesift.llm.rows import named

HITS_SCHEMA = "query_id long, vec_id long, score {}"


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the rows with a non-null id and a vector of finite numbers.

    Rows are deduplicated by id, keeping the smallest vector.
    """
    rows = df.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    is_finite = forall(
        "vector", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    valid_df = rows.filter(col("id").isNotNull() & is_finite)
    if rows.agg(count("id") == count_distinct("id")).first()[0]:
        return valid_df
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def cap_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids in each group of rows that differ only by id.

    Ties go to smaller ids and a query excludes only itself, so no other duplicate can be in any top
    ``k``. Spark also applies the limit before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*rows.drop("id").columns).orderBy("id")
    )
    return rows.withColumn("copy", row_number).filter(col("copy") <= k + 1).drop("copy")


def as_matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one zero-padded row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def search_block_pairs(
    rows: DataFrame,
    queries: DataFrame,
    group_keys: list[str],
    num_row_blocks: Column,
    num_query_blocks: Column,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to every pair of row and query blocks with matching ``group_keys``.

    Both sides are hash-partitioned by id into the given numbers of blocks to bound task memory.
    """

    def group_by_tile(
        df: DataFrame,
        block_column: str,
        num_blocks: Column,
        other_column: str,
        num_other_blocks: Column,
    ):
        return (
            df.withColumn(block_column, pmod(xxhash64("id"), num_blocks))
            .withColumn(
                other_column,
                explode(sequence(lit(0), num_other_blocks.cast("long") - 1)),
            )
            .groupBy(*group_keys, "row_part", "query_part")
        )

    row_blocks = group_by_tile(
        rows, "row_part", num_row_blocks, "query_part", num_query_blocks
    )
    # Queries often derive from the rows; re-alias their columns to avoid ambiguous references.
    queries = queries.toDF(*queries.columns)
    query_blocks = group_by_tile(
        queries, "query_part", num_query_blocks, "row_part", num_row_blocks
    )
    return row_blocks.cogroup(query_blocks).applyInArrow(search_fn, schema)


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits with a 1-based ``rank``. Ties go to the smaller id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)

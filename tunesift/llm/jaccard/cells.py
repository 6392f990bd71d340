"""Assign texts to cells by prefix filtering, so that every similar pair shares a cell.

With shingles ordered by ascending frequency, two sets with Jaccard similarity ``t`` share a shingle
within the first ``1 - t`` fraction of each (Chaudhuri, Ganti and Kaushik, 2006). A text whose prefix
shingles occur nowhere else has no matches, and common passages rarely appear in a prefix.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, pmod, xxhash64

from tunesift.llm.arrays import unique_with_inverse
from tunesift.llm.exchange import BLOCK_SCHEMA, Exchange
from tunesift.llm.words import shingle_sets
from tunesift.operators.joins import lookup_join
from tunesift.storage import Workspace

PART_BYTES = 6 * 1024 * 1024


def with_prefixes(
    df: DataFrame, total_bytes: int, width: int, threshold: Fraction
) -> DataFrame:
    """Add ``n_shingles`` and the shared ``prefix`` shingles to distinct (``key``, ``text``) rows.

    ``text`` is set to null where the prefix is empty. Document frequencies are counted by truncated
    hash. A collision can inflate a count, which adds work but never causes a false negative.
    """
    exchange = Exchange.among(math.ceil(total_bytes / PART_BYTES))
    hash_shift = max(0, 60 - total_bytes.bit_length())

    def compute_shingles(partition: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        sets = shingle_sets(partition["text"].combine_chunks(), width)
        return sets, np.concatenate(sets) >> hash_shift

    def request_counts(partition: pa.Table) -> pa.Table:
        keys, counts = np.unique(compute_shingles(partition)[1], return_counts=True)
        return exchange.ask_totals(partition["part"][0].as_py(), keys, counts[None])

    def select_prefixes(partition: pa.Table, responses: pa.Table) -> pa.Table:
        sets, truncated_hashes = compute_shingles(partition)
        keys, inverse = unique_with_inverse(truncated_hashes)
        counts = (
            exchange.read_totals(keys, responses)[0][inverse] if len(keys) else inverse
        )
        sizes = np.array([len(shingles) for shingles in sets])
        prefixes = [
            _shared_prefix(shingles, frequencies, threshold)
            for shingles, frequencies in zip(sets, np.split(counts, np.cumsum(sizes)))
        ]
        indices = pa.array(
            np.arange(len(partition)), mask=np.array([not len(x) for x in prefixes])
        )
        columns = [partition["key"], sizes, prefixes, partition["text"].take(indices)]
        return pa.table(columns, names=["key", "n_shingles", "prefix", "text"])

    grouped = df.withColumn("part", pmod(xxhash64("key"), exchange.parts)).groupBy(
        "part"
    )
    responses = exchange.answer_totals(
        grouped.applyInArrow(request_counts, BLOCK_SCHEMA)
    ).groupBy("part")
    schema = "key long, n_shingles long, prefix array<long>, text string"
    return grouped.cogroup(responses).applyInArrow(select_prefixes, schema)


def _shared_prefix(
    shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the shingles in a sorted set's rarest-first prefix that may occur in another set."""
    shared_idx = np.flatnonzero(counts > 1)
    length = len(shared_idx) - math.ceil(threshold * len(shingles)) + 1
    return shingles[
        shared_idx[np.argsort(counts[shared_idx], kind="stable")[: max(length, 0)]]
    ]


def assign_cells(prefixes_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Assign texts to cells, returning rows of ``cell``, ``key`` and ``n_shingles``.

    Each prefix shingle's cell ID is the minimum key among the texts whose prefix contains it.
    Near-duplicates share dozens of prefix shingles, but only one or a few cells.
    """
    postings_df = prefixes_df.select(
        "key", "n_shingles", explode("prefix").alias("shingle")
    )
    cells_df = workspace.stage(
        postings_df.groupBy("shingle")
        .agg(F.min("key").alias("cell"), count("*").alias("holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    return (
        lookup_join(postings_df, cells_df, ["shingle"], salt_by="key", how="inner")
        .drop("shingle")
        .distinct()
    )

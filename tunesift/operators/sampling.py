"""Deterministic hash-based sampling and splitting, independent of partitioning and row order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, when, xxhash64

_BITS_PER_PASS = 10
MAX_TICKETS_FETCHED = 10_000


def ticket(key: str, seed: int) -> Column:
    """Return a seeded 64-bit hash of ``key``. Distinct integer keys never collide."""
    return xxhash64(lit(seed), col(key).cast("bigint"))


def bernoulli_sample(
    df: DataFrame, key: str, probability: Column | float, seed: int
) -> DataFrame:
    """Sample each row with the given ``probability`` by keeping the lowest key hashes."""
    return df.filter(ticket(key, seed) / 2.0**64 + 0.5 <= probability)


def sample_rows(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Only an oversampled candidate set is sorted; otherwise every task would send ``size`` rows to
    the final merge. The oversampling margin exceeds ten standard deviations, so the probability of
    too few candidates is below 1e-20.
    """
    oversample_size = size + 10 * math.sqrt(size) + 100
    candidates_df = bernoulli_sample(
        df, key, oversample_size / max(df.count(), 1), seed
    )
    return candidates_df.orderBy(ticket(key, seed)).limit(size)


def _hash_at_quantile(hashes_df: DataFrame, share: Fraction) -> int | None:
    """Return the exact hash at quantile ``share`` using radix selection, without a full sort.

    Each pass buckets the hashes by their next few bits and keeps the bucket with the target rank.
    """
    rank, shift = None, 64
    while True:
        shift = max(shift - _BITS_PER_PASS, 0)
        bucket = shiftright("ticket", shift)
        bucket_counts = sorted(hashes_df.groupBy(bucket).count().collect())
        if rank is None:
            rank = math.ceil(share * sum(size for _, size in bucket_counts))
        if rank == 0:
            return None
        for prefix, size in bucket_counts:
            if rank <= size:
                hashes_df = hashes_df.filter(bucket == prefix)
                break
            rank -= size
        if size <= MAX_TICKETS_FETCHED or shift == 0:
            return (
                hashes_df.orderBy("ticket").limit(rank).agg(F.max("ticket")).first()[0]
            )


def with_train_test_split(
    df: DataFrame, key: str, test_share: float, seed: int
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_share`` of the rows, rounded up, else 'train'."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    key_hash = ticket(key, seed)
    threshold = _hash_at_quantile(
        df.select(key_hash.alias("ticket")), Fraction(str(test_share))
    )
    return df.withColumn(
        "split", when(key_hash <= lit(threshold), "test").otherwise("train")
    )

"""Encode texts as n-grams of word codes and assign each n-gram to a shard.

N-grams are stored as matrix columns: row 0 is the predicted word, and row ``i`` is the word ``i``
positions before it. Each text is padded with a start token and terminated with an end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tunesift.llm.arrays import HASH_MULTIPLIER, among, mix64, fast_argsort
from tunesift.llm.exchange import Exchange
from tunesift.llm.rows import slice_batches
from tunesift.llm.words import split_words
from tunesift.storage import Workspace

START, END = 1, 2

SHARD_TOKENS = 700_000
# Size limits for the lookup data sent to every task. Words over the first limit use their 64-bit
# hash as their code, and n-grams over the second make shards larger. Neither affects the counts.
MAX_SHORT_CODES = 1 << 19
MAX_SPLIT_GRAMS = 1 << 20

_PLANNING_SAMPLE_FRACTION = 0.125


def sequence_keys(words: np.ndarray) -> np.ndarray:
    """Return a key per column: 0 for no words, the word code for one word, otherwise a hash."""
    keys = words[0] if len(words) else np.zeros(words.shape[1], np.int64)
    for word in words[1:]:
        keys = mix64(keys) + word * HASH_MULTIPLIER
    return keys


@dataclass(frozen=True)
class ShardLayout:
    """The encoding and partitioning scheme for n-grams.

    ``coding`` holds the sorted hashes of frequent words and their short codes, which pack well.

    N-grams are partitioned by predicted word, which co-locates that word's whole hierarchy. If a
    word is too frequent for one shard, the partition key is extended with the preceding word, and
    so on. ``split`` lists the keys of these skewed sequences. A full n-gram that is still too
    frequent is salted by document.
    """

    order: int
    coding: Broadcast
    split: np.ndarray
    exchange: Exchange

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one n-gram per token, and the token count of each text."""
        (hashes, codes), (vocabulary, indices, counts) = self.coding.value, split_words(
            texts
        )
        frequent = fast_argsort(vocabulary)
        frequent = frequent[among(vocabulary[frequent], hashes)]
        vocabulary[frequent] = codes[hashes.searchsorted(vocabulary[frequent])]
        tokens = np.insert(vocabulary[indices], np.cumsum(counts), END)
        lengths = counts + 1
        ngrams = [tokens]
        for _ in range(self.order - 1):
            ngrams.append(np.roll(ngrams[-1], 1))
            ngrams[-1][np.cumsum(lengths) - lengths] = START
        return np.stack(ngrams), lengths

    def shard_keys(self, entries: np.ndarray) -> np.ndarray:
        """Return each n-gram's partition key. The row after the n-grams is the document salt."""
        keys = entries[0].copy()
        skewed = np.arange(entries.shape[1])
        for length in range(2, self.order + 2):
            skewed = skewed[among(keys[skewed], self.split)]
            keys[skewed] = sequence_keys(entries[:length].take(skewed, axis=1))
        return keys


def fit_layout(texts: DataFrame, order: int) -> ShardLayout:
    """Plan a shard layout from a sample of ``text``, similar to Spark's range partitioning.

    The layout only affects encoding and partitioning. Every token is counted under any layout.
    """
    texts = texts.sample(_PLANNING_SAMPLE_FRACTION, seed=0)
    coding, n_tokens = _fit_coding(texts)
    unsharded = ShardLayout(order, coding, np.empty(0, np.int64), Exchange.among(1))
    shard_tokens = SHARD_TOKENS * _PLANNING_SAMPLE_FRACTION

    def count_frequent_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ngrams, _ = unsharded.grams(batch["text"])
            for length in range(1, order + 1):
                keys, counts = np.unique(
                    sequence_keys(ngrams[:length]), return_counts=True
                )
                # Pruning counts below 1/8 of this batch's share of a shard undercounts a key by at
                # most 1/8 of a shard.
                is_frequent = counts >= shard_tokens / 8 * ngrams.shape[1] / n_tokens
                yield pa.record_batch(
                    [keys[is_frequent], counts[is_frequent]], ["key", "count"]
                )

    counts = _sum_counts(
        texts.mapInArrow(count_frequent_ngrams, "key long, count long")
    )
    split = _most_frequent_keys(
        counts.filter(col("count") >= shard_tokens / 8), MAX_SPLIT_GRAMS
    )
    return ShardLayout(
        order,
        coding,
        np.sort(split),
        Exchange.among(math.ceil(n_tokens / shard_tokens)),
    )


def _fit_coding(texts: DataFrame) -> tuple[Broadcast, int]:
    """Assign short codes by word frequency. Return the broadcast mapping and total token count."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            vocabulary, indices, lengths = split_words(batch["text"])
            counts = np.bincount(indices, minlength=len(vocabulary))
            keys = np.append(vocabulary, END)
            counts = np.append(counts, len(indices) + len(lengths))
            yield pa.record_batch([keys, counts], ["key", "count"])

    with Workspace(texts.sparkSession) as workspace:
        counts = workspace.stage(
            _sum_counts(texts.mapInArrow(count_words, "key long, count long"))
        )
        n_tokens = counts.filter(col("key") == END).agg(F.sum("count")).first()[0] or 0
        top_hashes = _most_frequent_keys(
            counts.filter(f"key != {END} AND count > 1"), MAX_SHORT_CODES
        )
    ranks = np.argsort(top_hashes)
    coding = top_hashes[ranks], (ranks + END + 1).astype(np.int32)
    return texts.sparkSession.sparkContext.broadcast(coding), n_tokens


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def _most_frequent_keys(counts: DataFrame, limit: int) -> np.ndarray:
    top = counts.orderBy(desc("count"), "key").limit(limit).toArrow()
    return top.sort_by([("count", "descending"), ("key", "ascending")])[
        "key"
    ].to_numpy()

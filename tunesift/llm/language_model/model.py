"""Sharded training and scoring for a hierarchical Pitman-Yor language model (Teh, 2006).

The model is a materialized table that grows with the corpus. Each shard samples its own seatings,
and restaurant totals are synchronized between rounds, as in distributed Gibbs sampling for topic
models (Newman, Asuncion, Smyth and Welling, 2009). Each round produces one sample of the whole
hierarchy, and a token's probability is the mean prediction across samples.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from tunesift.llm.arrays import among, unique_with_inverse, sorted_distinct
from tunesift.llm.exchange import BLOCK_SCHEMA, to_block_table, unpack_all
from tunesift.llm.language_model.grams import ShardLayout, fit_layout
from tunesift.llm.language_model.seating import Seating
from tunesift.llm.language_model.shard import Hierarchy, Prior, count_unique_columns
from tunesift.llm.rows import KeyedTexts, named, slice_batches, text_or_empty
from tunesift.storage import Workspace, release_shuffles, stage

# Priors for the unigram and bigram levels. Add a third for a trigram model.
BIGRAM_PRIORS = (Prior(0.7, 100.0), Prior(0.85, 5.0))

# A shard's blocks are tagged by kind. Blocks of the same kind are ordered by sender.
_TAGGED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, kind string"

# Log-probabilities are shuffled as fixed-point integers in these units, so they pack well and sum
# exactly.
_SUM_COLUMNS = ["n_tokens", "n_unknown", "base_whole", "base_fraction", "loss"]
_BASE_UNIT, _SCORE_UNIT = 2.0**-42, 2.0**-30


@dataclass(frozen=True)
class SamplingSchedule:
    """The sampler's schedule: ``burn_in`` sweeps, then ``samples`` rounds of ``sweeps`` each."""

    priors: Sequence[Prior] = BIGRAM_PRIORS
    burn_in: int = 2
    samples: int = 3
    sweeps: int = 2
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """Training n-grams with their counts and sampled table counts, stored as per-shard blocks.

    The base distribution is uniform over the ``vocabulary`` plus one out-of-vocabulary token.
    """

    layout: ShardLayout
    sampling: SamplingSchedule
    blocks: DataFrame
    tokens: int
    vocabulary: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        sampling: SamplingSchedule = SamplingSchedule(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LanguageModel:
        """Train on all tokens of all documents. An empty or null text counts as one end token."""
        texts = documents.select(
            named(id_column).alias("id"), text_or_empty(text_column).alias("text")
        )
        layout = fit_layout(texts, len(sampling.priors))
        with Workspace(documents.sparkSession) as workspace:
            state = workspace.stage(_build_initial_state(texts, layout))
            ngrams = stage(state.filter("kind = 'grams'"))
            samples = []
            model = cls(layout, sampling, ngrams, *_corpus_size(ngrams, layout))
            for sample_index in range(sampling.samples):
                release_shuffles(documents.sparkSession)
                prev_state, state = state, workspace.stage(
                    model._next_state(state, sample_index)
                )
                workspace.discard(prev_state)
                samples.append(stage(state.filter("kind = 'tables'")))
        release_shuffles(documents.sparkSession)
        return replace(model, blocks=reduce(DataFrame.union, samples, ngrams))

    def _next_state(self, state: DataFrame, sample_index: int) -> DataFrame:
        """Run one sampling round per shard from ``state``, holding other shards' totals fixed."""
        layout = self.layout
        sampling = self.sampling
        base_prob = 1 / (self.vocabulary + 1)

        def resample_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
            shard_id, (ngrams,) = shard["part"][0].as_py(), _unpack_by_kind(
                shard, "grams"
            )
            hierarchy = Hierarchy(ngrams[:-1], layout.split)
            seating_blocks = zip(
                _unpack_by_kind(shard, "tables"), _unpack_by_kind(shard, "sizes")
            )
            seatings = [
                Seating(tables[0], sizes[0]) for tables, sizes in seating_blocks
            ]
            totals = layout.exchange.read_totals(hierarchy.keys, responses)
            remote_totals = totals - hierarchy.tally_seatings(seatings)
            rng = np.random.default_rng([sampling.seed, sample_index, shard_id])
            for _ in range(sampling.sweeps + (0 if sample_index else sampling.burn_in)):
                seatings = hierarchy.sweep(
                    seatings, remote_totals, sampling.priors, base_prob, rng
                )
            return _serialize_state(layout, shard_id, sample_index, hierarchy, seatings)

        shards = self.blocks.union(state.filter("kind IN ('tables', 'sizes')"))
        responses_df = layout.exchange.answer_totals(
            state.filter("kind = 'tallies'").drop("kind")
        )
        cogrouped = shards.groupBy("part").cogroup(responses_df.groupBy("part"))
        return cogrouped.applyInArrow(resample_shard, _TAGGED_BLOCK_SCHEMA)

    def score(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under an add-one
        smoothed unigram baseline. A null or empty text counts as one end token. Rows with null or
        duplicate ids are scored normally. An untrained model gives every text probability 1.
        """
        keyed = KeyedTexts(documents, id_column, text_column)
        tokens = _shard_tokens(keyed.distinct_rows, self.layout)
        scorer = _Scorer(self.layout, self.sampling, self.tokens, self.vocabulary)
        # Both steps reuse the same shuffle output.
        shards = self.blocks.union(tokens.withColumn("kind", lit("tokens"))).groupBy(
            "part"
        )
        requests_df = shards.applyInArrow(lambda shard: scorer.ask(shard), BLOCK_SCHEMA)
        responses_df = self.layout.exchange.answer_totals(requests_df)
        partial_sums = shards.cogroup(responses_df.groupBy("part")).applyInArrow(
            lambda shard, responses: scorer.score(shard, responses), BLOCK_SCHEMA
        )
        sums = self.layout.exchange.totals_as_rows(partial_sums, _SUM_COLUMNS)
        scores = stage(sums).selectExpr(
            "key",
            "n_tokens",
            "n_tokens - n_unknown AS n_known",
            f"-base_whole - base_fraction * {_BASE_UNIT}D AS base_score",
            f"-loss * {_SCORE_UNIT}D AS score",
        )
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        return keyed.attach(scores.withColumn("perplexity", perplexity))


@dataclass(frozen=True)
class _Scorer:
    """Scores the tokens routed to a shard using the global restaurant totals."""

    layout: ShardLayout
    sampling: SamplingSchedule
    tokens: int
    vocabulary: int

    def _restore(
        self, shard: pa.Table
    ) -> tuple[Hierarchy, np.ndarray, np.ndarray, list]:
        """Return the query and training n-gram hierarchy, text keys, word counts and samples."""
        empty = np.empty((self.layout.order + 1, 0), np.int64)
        train, query = (
            np.hstack([empty, *_unpack_by_kind(shard, x)]) for x in ("grams", "tokens")
        )
        hierarchy = Hierarchy(np.hstack([query[:-1], train[:-1]]), self.layout.split)
        occurrences = hierarchy.occurrences(
            np.append(np.zeros_like(query[-1]), train[-1])
        )
        samples = _expand_samples(
            _unpack_by_kind(shard, "tables"), occurrences, self.sampling.samples
        )
        samples = [
            (hierarchy.customers(occurrences[-1], tables), tables) for tables in samples
        ]
        return hierarchy, query[-1].copy(), occurrences[0], samples

    def ask(self, shard: pa.Table) -> pa.Table:
        """Emit the shard's word counts and per-sample customer and table counts for aggregation."""
        hierarchy, _, word_counts, samples = self._restore(shard)
        counts = [hierarchy.tally(values) for sample in samples for values in sample]
        counts = np.stack([*counts, hierarchy.tally([word_counts])])
        return self.layout.exchange.ask_totals(
            shard["part"][0].as_py(), hierarchy.keys, counts
        )

    def score(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        """Score the shard's tokens and emit partial sums for each text."""
        hierarchy, keys, word_counts, samples = self._restore(shard)
        totals = self.layout.exchange.read_totals(hierarchy.keys, responses)
        priors = self.sampling.priors
        base_prob = 1 / (self.vocabulary + 1)
        unigrams = hierarchy.levels[0]
        probabilities = sum(
            hierarchy.predict(list(zip(*sample)), sample_totals, priors, base_prob)[-1][
                : len(keys)
            ]
            for sample, sample_totals in zip(
                samples, np.split(totals[:-1], len(samples))
            )
        )
        word_counts[unigrams.split_dishes] = totals[-1][unigrams.split_totals]
        counts = reduce(np.take, (x.members for x in hierarchy.levels), word_counts)[
            : len(keys)
        ]
        base_losses = np.log10((self.tokens + self.vocabulary + 1) / (counts + 1))
        losses = -np.log10(probabilities / len(samples))
        text_keys, inverse = unique_with_inverse(keys)
        n_tokens, n_unknown, base_loss, loss = (
            np.bincount(inverse, values)
            for values in (None, counts == 0, base_losses, losses)
        )
        base_whole, base_fraction = np.divmod(base_loss, 1)
        sums = [
            n_tokens,
            n_unknown,
            base_whole,
            base_fraction / _BASE_UNIT,
            loss / _SCORE_UNIT,
        ]
        shard_id = shard["part"][0].as_py()
        return self.layout.exchange.ask_totals(
            shard_id, text_keys, np.rint(sums).astype(np.int64)
        )


def _build_initial_state(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Count each shard's distinct n-grams and initialize its seatings with one table per dish."""

    def init_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["part"][0].as_py()
        ngrams = count_unique_columns(np.hstack(unpack_all(shard))[:-1])
        hierarchy = Hierarchy(ngrams[:-1], layout.split)
        state = _serialize_state(
            layout, shard_id, 0, hierarchy, hierarchy.first_seatings(ngrams[-1])
        )
        return pa.concat_tables(
            [_pack_tagged_block(shard_id, "grams", 0, ngrams), state]
        )

    salted = texts.withColumn(
        "key", pmod(xxhash64("text", "id"), 8 * layout.exchange.parts)
    )
    return (
        _shard_tokens(salted, layout)
        .groupBy("part")
        .applyInArrow(init_shard, _TAGGED_BLOCK_SCHEMA)
    )


def _serialize_state(
    layout: ShardLayout,
    shard_id: int,
    sample_index: int,
    hierarchy: Hierarchy,
    seatings: list[Seating],
) -> pa.Table:
    """Serialize a shard's seatings and route its partial counts to the shards that sum them."""
    requests = layout.exchange.ask_totals(
        shard_id, hierarchy.keys, hierarchy.tally_seatings(seatings)
    )
    seating_blocks = [
        _pack_tagged_block(shard_id, kind, block_index, values[None])
        for block_index, seating in enumerate(seatings, sample_index * layout.order)
        for kind, values in seating._asdict().items()
    ]
    return pa.concat_tables(
        [*seating_blocks, requests.append_column("kind", [["tallies"] * len(requests)])]
    )


def _shard_tokens(texts: DataFrame, layout: ShardLayout) -> DataFrame:
    """Route each token's n-gram to its shard, in blocks whose last row is the text's ``key``."""

    def partition_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 6 * 1024 * 1024):
            keys, (ngrams, lengths) = batch["key"].to_numpy(), layout.grams(
                batch["text"]
            )
            entries = np.vstack([ngrams, keys.repeat(lengths)])
            sender = int(layout.exchange.part_of(keys[:1])[0])
            yield from layout.exchange.send(
                sender, layout.shard_keys(entries), entries
            ).to_batches()

    blocks = texts.select("key", "text").mapInArrow(partition_ngrams, BLOCK_SCHEMA)
    return layout.exchange.deliver(blocks, layout.shard_keys)


def _corpus_size(ngrams: DataFrame, layout: ShardLayout) -> tuple[int, int]:
    """Return the token count and vocabulary size. Only split words span multiple shards."""

    def compute_block_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "block", limit=1):
            (entries,) = unpack_all(pa.table(batch))
            words = sorted_distinct(entries[0])
            is_split = among(words, layout.split)
            columns = [
                [entries[-1].sum()],
                [np.count_nonzero(~is_split)],
                [words[is_split]],
            ]
            yield pa.record_batch(columns, ["tokens", "words", "split"])

    with Workspace(ngrams.sparkSession) as workspace:
        stats = workspace.stage(
            ngrams.mapInArrow(
                compute_block_stats, "tokens long, words long, split array<long>"
            )
        )
        n_tokens, n_words = stats.agg(F.sum("tokens"), F.sum("words")).first()
        return (
            n_tokens or 0,
            (n_words or 0) + stats.select(explode("split")).distinct().count(),
        )


def _pack_tagged_block(
    shard_id: int, kind: str, block_index: int, matrix: np.ndarray
) -> pa.Table:
    return to_block_table(block_index, [(shard_id, matrix)]).append_column(
        "kind", [[kind]]
    )


def _unpack_by_kind(shard: pa.Table, kind: str) -> list[np.ndarray]:
    return unpack_all(shard.filter(pc.equal(shard["kind"], kind)))


def _expand_samples(
    blocks: list[np.ndarray], occurrences: list[np.ndarray], n_samples: int
) -> list[list[np.ndarray]]:
    """Return each sample's table counts per level, with 0 for dishes unseen in training."""
    expanded = [
        [np.zeros_like(counts) for counts in occurrences] for _ in range(n_samples)
    ]
    for block_index, tables in enumerate(blocks):
        sample_index, level = divmod(block_index, len(occurrences))
        expanded[sample_index][level][occurrences[level] > 0] = tables[0]
    return expanded

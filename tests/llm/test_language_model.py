"""Tests for the Pitman-Yor language model's sampler, probabilities and token counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    CLASHING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    stored,
    with_clashing_columns,
    split_words,
)
from tunesift.llm.language_model import grams
from tunesift.llm.language_model.model import LanguageModel, SamplingSchedule
from tunesift.llm.language_model.seating import Seating
from tunesift.llm.language_model.shard import Prior
from tunesift.llm.queries import language_model_scores
from tunesift.session import create_small_dataframe

TRIGRAM_PRIORS = (Prior(0.5, 3.0), Prior(0.7, 2.0), Prior(0.8, 1.0))


def _tokens(text):
    return [*split_words(text), "end"]


def _ngrams(text, order):
    padded = ["start"] * (order - 1) + _tokens(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


def _assert_counts(rows, docs, train_texts):
    counts = Counter(token for text in train_texts for token in _tokens(text))
    total = counts.total() + len(counts) + 1
    for doc_id, text in docs:
        token_counts, row = [counts[token] for token in _tokens(text)], rows[doc_id]
        base_score = sum(math.log10((count + 1) / total) for count in token_counts)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-11)


def test_sampler_converges_to_exact_table_count_distribution():
    customers = 6
    discount = 0.6
    new_table_weight = 0.9
    chains = 40_000
    stirling = np.eye(customers + 1)[1]
    for seated in range(1, customers):
        stirling = (
            np.roll(stirling, 1)
            + (seated - discount * np.arange(customers + 1)) * stirling
        )
    exact = stirling * new_table_weight ** np.arange(customers + 1)

    rng = np.random.default_rng(0)
    seating = Seating.together(np.full(chains, customers))
    for _ in range(80):
        seating = seating.reseated(discount, np.full(chains, new_table_weight), rng)
    assert (seating.customers == customers).all() and (seating.sizes > 0).all()
    assert np.bincount(seating.tables) / chains == pytest.approx(
        exact / exact.sum(), abs=0.01
    )


def test_resized_seating_matches_new_customer_counts():
    seating = Seating(np.array([3, 1, 2]), np.array([5, 1, 1, 2, 1, 9]))
    customers = [1, 7, 10]
    resized = seating.resized(np.array(customers), np.random.default_rng(0))
    assert (resized.tables.tolist(), resized.sizes.tolist()) == (
        [1, 1, 2],
        [1, 7, 1, 9],
    )


def test_sharded_model_without_sweeps_matches_interpolated_kneser_ney(
    spark, monkeypatch
):
    monkeypatch.setattr(grams, "SHARD_TOKENS", 500)
    monkeypatch.setattr(grams, "MAX_SPLIT_GRAMS", 0)
    monkeypatch.setattr(grams, "MAX_SHORT_CODES", 20)
    texts = [*EDGE_CASE_TEXTS, *(random_prose(seed, 50, 80) for seed in range(60))]
    train_texts = texts[:50]
    schedule = SamplingSchedule(TRIGRAM_PRIORS, burn_in=0, samples=1, sweeps=0)
    rows = collect_by_id(
        LanguageModel.fit(documents(spark, train_texts), schedule).score(
            documents(spark, texts)
        )
    )

    levels = [Counter(ngram for text in train_texts for ngram in _ngrams(text, 3))]
    for _ in range(2):
        levels.insert(0, Counter(ngram[1:] for ngram in levels[0]))

    def compute_probability(ngram):
        if not ngram:
            return 1 / (len(levels[0]) + 1)
        level, (discount, strength) = (
            levels[len(ngram) - 1],
            TRIGRAM_PRIORS[len(ngram) - 1],
        )
        successor_counts = [
            count for other, count in level.items() if other[:-1] == ngram[:-1]
        ]
        backoff = (strength + discount * len(successor_counts)) * compute_probability(
            ngram[1:]
        )
        return (max(level[ngram] - discount, 0) + backoff) / (
            strength + sum(successor_counts)
        )

    for doc_id, text in enumerate(texts):
        expected = sum(
            math.log10(compute_probability(ngram)) for ngram in _ngrams(text, 3)
        )
        assert rows[doc_id]["score"] == pytest.approx(expected)


def test_sampled_probabilities_sum_to_one_when_frequent_ngrams_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(grams, "SHARD_TOKENS", 150)
    train_texts = (
        [None] * 900
        + ["a" + " " * n_spaces for n_spaces in range(40)]
        + ["a a", "A a a"]
    )
    model = LanguageModel.fit(documents(spark, train_texts))
    assert len(model.layout.split) >= 3 and model.layout.exchange.parts > 4

    # With one known word and one unknown token, these texts cover nearly all probability mass.
    texts = [" ".join(f"{n:b}"[1:]).replace("0", "a") for n in range(1, 2**14)]
    rows = collect_by_id(model.score(documents(spark, texts)))
    assert sum(10 ** row["score"] for row in rows.values()) == pytest.approx(
        1 - 1e-5, abs=1e-5
    )
    _assert_counts(rows, enumerate(texts), train_texts)


def test_scores_every_edge_case_row(spark):
    docs = [
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (None, "a b"),
        (None, None),
        (2, "a b " * 100_000),
    ]
    df = with_clashing_columns(
        create_small_dataframe(spark, docs, DOCUMENT_SCHEMA)
    ).selectExpr("*", "0 AS score")
    rows = LanguageModel.fit(df, SamplingSchedule(samples=1)).score(df).collect()
    assert sorted(row.n_tokens for row in rows) == [1, 2, 3, 3, 3, 200_001]
    assert len({round(row.score, 9) for row in rows if row.text == "a b"}) == 1
    assert all(
        row.score < 0 and row[name] == "mine"
        for row in rows
        for name in CLASHING_COLUMNS
    )


def test_handles_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []), SamplingSchedule(samples=1))
    assert model.score(documents(spark, [])).collect() == []
    row = model.score(documents(spark, ["a b"])).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_query_returns_exact_counts_and_beats_unigrams_on_held_out_texts(
    spark, small_dir
):
    docs = stored(small_dir, "documents", ["doc_id", "text"])
    held_out_ids = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in docs if doc_id not in held_out_ids]
    rows = collect_by_id(language_model_scores(spark, small_dir))
    _assert_counts(rows, docs, train_texts)
    assert {doc_id for doc_id, row in rows.items() if row["held_out"]} == held_out_ids
    assert {row["train_tokens"] for row in rows.values()} == {
        sum(len(_tokens(text)) for text in train_texts)
    }
    assert sum(rows[doc_id]["score"] for doc_id in held_out_ids) > 0.97 * sum(
        rows[doc_id]["base_score"] for doc_id in held_out_ids
    )

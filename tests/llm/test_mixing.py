"""Tests for per-source mixing targets and exact truncation to each word budget."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    random_prose,
    stored,
    with_clashing_columns,
    split_words,
)
from tunesift.llm import mixing
from tunesift.llm.mixing import allocate, cyclic_weights, build_mixture, word_count
from tunesift.llm.queries import SOURCE_WEIGHTS, source_mix
from tunesift.session import create_small_dataframe

SCHEMA = "doc_id long, source string, text string"


def _allocate_by_word_count(df, **options):
    return allocate(
        df, cyclic_weights(df, SOURCE_WEIGHTS), word_count(col("text")), **options
    )


def _assert_exact_budgets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size]
        assert max(epochs, default=0) <= min(3, min(epochs, default=0) + 1)
        assert sum(not epoch.is_integer() for epoch in epochs) <= 1
        assert not any(row.taken for row in source_rows if not row.size)


def test_excess_budget_of_small_sources_is_fully_redistributed(spark):
    sizes = {"B": 10, "a": 70, "b": 400, "c": 0, "é": 420, None: 100}
    rows = [
        (doc_id, source, "w " * size)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    targets = {
        row.source: row.target
        for row in _allocate_by_word_count(
            create_small_dataframe(spark, rows, SCHEMA)
        ).collect()
    }
    assert targets == pytest.approx(
        {"B": 30, "a": 210, "b": 190, "c": 0, "é": 380, None: 190}
    )


def test_word_budgets_are_exact_regardless_of_partitioning(spark, monkeypatch):
    rows = [
        (n, ["hot", "hot", "b", None, f"s{n % 4}"][n % 5], random_prose(n, n % 40))
        for n in range(400)
    ]
    rows += (
        [(None, "b", text) for text in EDGE_CASE_TEXTS]
        + rows[:9]
        + [(999, "hot", "long " * 30_000)]
    )
    df = with_clashing_columns(create_small_dataframe(spark, rows, SCHEMA)).selectExpr(
        "*", "1 AS taken"
    )
    baseline = _allocate_by_word_count(df).collect()
    assert len(baseline) == len(rows) and all(
        row.size == len(split_words(row.text)) for row in baseline
    )
    assert all(row[name] == "mine" for row in baseline for name in CLASHING_COLUMNS)
    _assert_exact_budgets(baseline)

    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 10)
    reallocated_df = _allocate_by_word_count(df.repartition(5))
    assert sorted(reallocated_df.collect(), key=str) == sorted(baseline, key=str)
    totals_df = (
        build_mixture(reallocated_df)
        .groupBy("source")
        .agg(F.sum(word_count(col("text"))), F.max("target"))
    )
    assert all(
        abs(n_words - target) <= 0.5 for _, n_words, target in totals_df.collect()
    )


def test_last_epoch_is_truncated_at_word_boundary(spark):
    allocated_df = _allocate_by_word_count(
        create_small_dataframe(spark, [(1, "a", " one\ttwo \n three four ")], SCHEMA),
        share=1.5,
    )
    texts = build_mixture(allocated_df).orderBy("epoch").select("text").collect()
    assert texts == [(" one\ttwo \n three four ",), (" one\ttwo",)]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "a", "")]])
def test_handles_input_without_words(spark, rows):
    allocated_df = _allocate_by_word_count(create_small_dataframe(spark, rows, SCHEMA))
    assert allocated_df.select("target", "taken").collect() == [(0, 0)] * len(rows)


def test_query_total_budget_matches_corpus_word_count(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in stored(sample_dir, "documents", ["doc_id", "text"])
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(sizes.values())
    )
    _assert_exact_budgets(rows)

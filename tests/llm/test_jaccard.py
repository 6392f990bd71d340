"""Tests for the Jaccard similarity join on shingles, using a brute-force all-pairs reference."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    CLASHING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_near_duplicate,
    random_prose,
    stored,
    with_clashing_columns,
    split_words,
)
from tunesift.llm.jaccard import cells, join
from tunesift.llm.jaccard.join import (
    with_near_duplicate_components,
    find_similar_pairs,
    remove_near_duplicates,
)
from tunesift.llm.jaccard.rtree import CountTree, count_vectors
from tunesift.llm.queries import near_duplicates
from tunesift.session import create_small_dataframe

LONG = random_prose(9, 900).split()
NUMBERS = [str(number) for number in range(60)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *("a b c", "A  b\nC", "a b c d", "b a c", "ha " * 9, "ha " * 50_000),
    *(" ".join(NUMBERS[:n_words]) for n_words in (14, 12, 54, 43)),
    *(make_near_duplicate(random_prose(1, 150), seed, seed % 5) for seed in range(70)),
    *(" ".join(LONG[start : start + 200]) for start in range(0, 700, 15)),
    *(f"{random_prose(2, 100)} {random_prose(seed, seed)}" for seed in range(3, 40)),
]


def _shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def _expected_pairs(shingle_sets):
    for (left_id, left_set), (right_id, right_set) in combinations(
        sorted(shingle_sets.items()), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= 80 * (
            union := len(left_set) + len(right_set) - overlap
        ):
            yield left_id, right_id, overlap, union


def _expected_components(docs):
    shingle_sets = {doc_id: _shingles(text) for doc_id, text in docs}
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id, *_ in _expected_pairs(shingle_sets):
        low, high = sorted((roots[left_id], roots[right_id]))
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    return {
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    }


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(join, "BLOCK_SHINGLES", 1500)
    monkeypatch.setattr(cells, "PART_BYTES", 30_000)


def test_tree_search_finds_all_similar_sets_and_prunes_most_others():
    rng = np.random.default_rng(0)
    token_sets = [
        np.unique(rng.integers(2**60, size=rng.integers(50, 200))) for _ in range(600)
    ]
    token_sets += [tokens[: -(len(tokens) // 5)] for tokens in token_sets]
    vectors = count_vectors(token_sets)
    sizes = np.array([len(tokens) for tokens in token_sets])
    tree = CountTree(vectors, sizes, np.arange(600))
    for i in range(600):
        candidates = tree.search(vectors[600 + i], Fraction(4, 5), np.ones(1200, bool))
        assert i in candidates and len(candidates) < 5


def test_components_match_brute_force_with_dense_cells(spark, small_tiles):
    components_df = with_near_duplicate_components(documents(spark, TEXTS)).drop("text")
    assert set(components_df.collect()) == _expected_components(enumerate(TEXTS))


def test_finds_all_similar_pairs_of_distinct_texts(spark, small_tiles):
    pairs_df, members_df = find_similar_pairs(documents(spark, TEXTS))
    text_keys = {
        doc_id: TEXTS.index(x) if split_words(x) else doc_id
        for doc_id, x in enumerate(TEXTS)
    }
    assert {
        doc_id: row["text_key"] for doc_id, row in collect_by_id(members_df).items()
    } == text_keys
    expected = _expected_pairs(
        {doc_id: _shingles(TEXTS[doc_id]) for doc_id in text_keys.values()}
    )
    assert sorted(pairs_df.collect()) == sorted(expected)


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A B"),
        (5, "c"),
        (None, "c"),
        (None, "d"),
        (3, None),
    ]
    df = with_clashing_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "0 n_shingles")
    actual = with_near_duplicate_components(df).collect()
    assert len(actual) == 7 and all(
        row[name] == "mine" for row in actual for name in CLASHING_COLUMNS
    )
    expected = {("a b", 1, 5), ("A B", 1, 5), ("c", 1, 5), ("d", 1, None), (None, 0, 3)}
    assert {(row.text, row.n_shingles, row.component_id) for row in actual} == expected
    deduped_df = remove_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sorted((row.text or "").lower() for row in deduped_df.collect()) == [
        "",
        "a b",
        "c",
        "d",
    ]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_input_without_words(spark, texts):
    components_df = with_near_duplicate_components(documents(spark, texts)).drop("text")
    assert set(components_df.collect()) == _expected_components(enumerate(texts))


def test_query_matches_brute_force(spark, sample_dir):
    expected = _expected_components(stored(sample_dir, "documents", ["doc_id", "text"]))
    assert set(near_duplicates(spark, sample_dir).collect()) == expected

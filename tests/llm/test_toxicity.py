"""Tests for fuzzy matching, context windows and the toxicity model. All insults are synthetic."""

import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    stored,
    with_clashing_columns,
)
from tunesift.llm.queries import (
    read_corpus_table,
    train_toxicity_model,
    toxicity_scores,
)
from tunesift.llm.toxicity.levenshtein import FuzzyLexicon
from tunesift.llm.toxicity.mentions import AIMED, ALONE, QUOTED, REPORTED, MentionFinder
from tunesift.llm.toxicity.training import fit_toxicity
from tunesift.session import create_small_dataframe

LABELLED_SCHEMA = "text string, toxic int"
WORDS = st.text("abé", min_size=1, max_size=6)


def _edit_distance(word, term):
    row = list(range(len(term) + 1))
    for char in word:
        prev_row, row = row, [row[0] + 1]
        for i, term_char in enumerate(term):
            row.append(
                min(row[-1] + 1, prev_row[i + 1] + 1, prev_row[i] + (char != term_char))
            )
    return row[-1]


def _predict(spark, model, texts):
    rows = collect_by_id(model.score(documents(spark, texts)))
    return [rows[doc_id]["predicted"] for doc_id in range(len(texts))]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(WORDS, st.integers(0, 2), max_size=8),
    st.lists(st.text("abéx", max_size=8)),
)
def test_levenshtein_automaton_matches_brute_force(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words:
        expected = [
            (edits, x)
            for x, max_edits in terms.items()
            if (edits := _edit_distance(word, x)) <= max_edits
        ]
        assert lexicon.matches(word) == sorted(expected)


@pytest.mark.parametrize(
    ("text", "context"),
    [
        ("What an IDIOT.", 0),
        ("you idi0t", AIMED),
        ('He said "what an idiot" and left', QUOTED + REPORTED),
        ("The word ‘idiot’ is Greek", QUOTED + REPORTED),
        ("earlier\n> such an id*ot\nlater", QUOTED),
        ('"Fine" then, idiot, and "bye"', 0),
        ("it's that idiot, isn't it", 0),
    ],
)
def test_context_window_sets_mention_flags(text, context):
    assert [x.context for x in MentionFinder(["idiot"]).find(text)] == [context]


def test_seed_terms_distinguish_abuse_from_quotation_without_labels(spark):
    model = fit_toxicity(
        create_small_dataframe(spark, [("unlabelled", None)], LABELLED_SCHEMA)
    )
    texts = [
        "you stupd m0ron",
        'She wrote "you stupid moron", which was rude',
        "a fine day",
    ]
    texts += [
        "idiott",
        "good luck with the pitch: a closer look at the sum shows an idiom",
    ]
    assert _predict(spark, model, texts) == [1, 0, 0, 1, 0]
    assert model.score(documents(spark, [])).collect() == []


def test_training_learns_new_terms_and_excludes_benign_fuzzy_matches(spark):
    rng = random.Random(0)
    toxic = [
        (
            f"{random_prose(n, 30)} {rng.choice(['zorblax', 'grumpkin'])} {random_prose(-n, 9)}",
            1,
        )
        for n in range(60)
    ]
    clean = [
        (f"{random_prose(n, 40)} {rng.choice(['pumpkin', 'closer', 'rumpkin'])}", 0)
        for n in range(60, 600)
    ]
    near_duplicates = [
        (f"zorblax {random_prose(0, 200)} bystander {n}", 1) for n in range(30)
    ]
    model = fit_toxicity(
        create_small_dataframe(
            spark, [*toxic, *clean, *near_duplicates, (None, 0)], LABELLED_SCHEMA
        )
    )
    texts = [
        "a Zorblax!",
        "a z0rblax",
        "fine " * 200_000 + "grumpkin",
        "rumpkin closer",
        "bystander",
    ]
    assert _predict(spark, model, texts) == [1, 1, 1, 0, 0]

    edge_case_df = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS * 2)
    ).selectExpr("*", "9 AS score")
    for row in model.score(edge_case_df).collect():
        assert 0 < row.score < 0.5 and all(
            row[name] == "mine" for name in CLASHING_COLUMNS
        )


@pytest.mark.parametrize(
    ("text", "contexts"),
    [
        ("take out the trash", [ALONE]),
        ("trash here and trash there", [ALONE, ALONE]),
        ("trash, idiot, trash", [0, 0, 0]),
        ("idiot and tr4sh", [0, 0]),
        ("idiot " + "fine " * 300 + "trash", [0, ALONE]),
    ],
    ids=["once", "repeated", "in company", "misspelled in company", "far apart"],
)
def test_ambiguous_term_gets_alone_flag_when_no_other_term_is_nearby(text, contexts):
    finder = MentionFinder(["idiot", "trash"], ambiguous=["trash"])
    assert [x.context for x in finder.find(text)] == contexts


def test_training_learns_whether_term_is_toxic_in_isolation(spark):
    rng = random.Random(0)
    terms = ["zorblax", "grumpkin", "snarfle"]
    toxic = [
        (" ".join([random_prose(n, 30), *rng.sample(terms, 2)]), 1) for n in range(90)
    ]
    benign = [(f"{random_prose(n, 30)} {terms[n % 3]}", 0) for n in range(90, 111)]
    clean = [(random_prose(n, 30), 0) for n in range(111, 700)]
    model = fit_toxicity(
        create_small_dataframe(spark, [*toxic, *benign, *clean], LABELLED_SCHEMA)
    )
    texts = [
        "a zorblax grew here",
        "zorblax and grumpkin",
        "snarfle z0rblax",
        "what an idiot",
    ]
    assert _predict(spark, model, texts) == [0, 1, 1, 1]


def test_query_meets_f1_target_on_held_out_labels(spark, large_dir):
    rows = collect_by_id(toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in rows.items()
    )
    labels = [
        x
        for x in stored(large_dir, "labels", ["doc_id", "toxic"])
        if rows[x[0]]["held_out"]
    ]
    true_positives = sum(toxic and rows[n]["predicted"] for n, toxic in labels)
    assert (
        2 * true_positives / sum(toxic + rows[n]["predicted"] for n, toxic in labels)
        >= 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    documents_df, labels_df = (
        read_corpus_table(spark, small_dir, x) for x in ("documents", "labels")
    )
    flipped = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    assert train_toxicity_model(documents_df, labels_df) == train_toxicity_model(
        documents_df, labels_df.withColumn("toxic", flipped)
    )

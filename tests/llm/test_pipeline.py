"""Tests for each pipeline stage on synthetic cases, plus an end-to-end run on a sample corpus."""

from collections import Counter
from string import ascii_letters

import pytest

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    documents,
    make_near_duplicate,
    random_prose,
    split_words,
)
from tunesift.session import create_small_dataframe
from tunesift.storage import stage

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_prose(100, 120)


def _folder(spark, corpus_dir, texts):
    rows = [
        (n, x, None, [None, "a", "b"][n % 3], x and len(x) or 0)
        for n, x in enumerate(texts)
    ]
    extra_cols = [
        f"'mine' AS {name}"
        for name in ("score", "size", "others", "span_starts", "epoch")
    ]
    create_small_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", *extra_cols
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_small_dataframe(
        spark, [(1, 0), (None, 1)], "doc_id long, toxic int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_texts = [random_prose(seed, 150) for seed in range(20)]
    texts_to_drop = [
        f"{random_prose(30, 50)} you idiot",
        clean_texts[3],
        make_near_duplicate(clean_texts[4], 0, 1),
    ]
    overlapping_texts = [
        f"{random_prose(40, 90)}.{PASSAGE}!",
        f"?{PASSAGE},{random_prose(41, 90)}",
    ]
    corpus_dir = _folder(
        spark, tmp_path, [*clean_texts, *texts_to_drop, *overlapping_texts, None, ""]
    )
    input_df = docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    outputs = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, corpus_dir))
        outputs.append(docs.collect())
    non_toxic, deduped, trimmed, mixed, tokenized = outputs

    assert {row.doc_id for row in non_toxic} == set(range(27)) - {20}
    assert {row.doc_id for row in deduped} == set(range(27)) - {20, 21, 22}
    texts = {row.doc_id: row.text for row in trimmed}
    expected_trimmed = {
        23: f"{random_prose(40, 90)}.!",
        24: f"?,{random_prose(41, 90)}",
        25: None,
        26: "",
    }
    assert texts == dict(enumerate(clean_texts)) | expected_trimmed
    words_per_source = Counter()
    for row in mixed:
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        words_per_source[row.source] += len(split_words(row.text))
    total_words = sum(len(split_words(text)) for text in texts.values())
    assert words_per_source == pytest.approx(
        {"a": total_words * 5 / 8, "b": total_words * 2 / 8, None: total_words / 8},
        abs=0.5,
    )
    assert sorted(row.doc_id for row in tokenized) == sorted(
        row.doc_id for row in mixed
    )
    assert all(
        row.n_tokens == len(row.token_ids) > 0 and row.size == "mine"
        for row in tokenized
    )


def test_removes_repeated_passages_meeting_word_or_byte_threshold(spark):
    single_letters = " ".join(ascii_letters[:51])
    accented = " ".join(f"é{n}" for n in range(51))
    fifty_words = " ".join(f"f{n}" for n in range(50))
    x_passage, y_passage = (
        "".join(f"{letter}{n:03}" for n in range(100)) for letter in "xy"
    )
    expected = {
        single_letters: "",
        f"({single_letters})": "()",
        f"one {accented} two": "onetwo",
        f"uno {accented} due, {fifty_words} tre": f"unodue, {fifty_words} tre",
        f"<{x_passage}>": "<>",
        f"[{x_passage}]": "[]",
    }
    too_short = [
        f"cats {fifty_words} run",
        f"dogs {fifty_words} rest",
        f"<{y_passage[1:]}>",
        f"[{y_passage[1:]}]",
    ]
    expected |= {text: text for text in too_short}
    rows = collect_by_id(
        corpus_pipeline.cut_repeated_passages(spark, documents(spark, expected), "")
    )
    assert [rows[doc_id]["text"] for doc_id in range(len(rows))] == list(
        expected.values()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [])).collect() == []


def test_runs_end_to_end_on_sample_corpus(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).select("doc_id", "n_tokens").collect()
    assert rows and max(Counter(row.doc_id for row in rows).values()) <= 3

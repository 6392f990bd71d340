"""Test column expressions against Python's built-in string, regex and number handling.

The input strings are synthetic, and many are deliberately corrupted.
"""

import ast
import math
import re
import time
from datetime import date

import pytest
from pyspark.sql.functions import array, col

from tests.support.tables import random_texts
from tunesift.functions import casts, labels, text, titles
from tunesift.functions.vectors import one_hot_vector
from tunesift.session import create_small_dataframe


def evaluate(spark, expression, values, data_type="string"):
    """Apply ``expression`` to each of ``values`` and return the results in input order."""
    df = create_small_dataframe(
        spark, enumerate(values), f"place int, value {data_type}"
    )
    return [
        row[1] for row in sorted(df.select("place", expression(col("value"))).collect())
    ]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (casts.parse_number, {" 7 ": 7.0, "-.5": -0.5, "1.": 1.0, "+1E2": 100.0}),
        (casts.parse_number, dict.fromkeys(["", " ", ".", "1d", "NaN", "1e999"])),
        (casts.parse_number, dict.fromkeys(["1,5", "\t1", "1\n", "١"])),
        (
            casts.parse_whole,
            {"2016.0": 2016, "2e3": 2000, "-0": 0, "2001.5": None, None: None},
        ),
        (
            casts.parse_whole,
            {str(2**63 - 1): 2**63 - 1, str(2**63): None, "1e19": None},
        ),
        (
            casts.parse_flag,
            {"TRUE": True, "false": False, "t": None, "1": None, " true": None},
        ),
        (
            casts.parse_date,
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2023-2-3": None},
        ),
        (
            casts.parse_date,
            dict.fromkeys(["2023", "2023-02-03 ", "2023-02-03T00", "0000-01-01"]),
        ),
    ],
)
def test_parsers_accept_only_well_formed_values(spark, parse, cases):
    assert evaluate(spark, parse, cases) == list(cases.values())


def test_integer_cast_rejects_fractional_and_out_of_range_values(spark):
    numbers = [3.0, -(2.0**63), 2.0**63, 0.5, math.nan, math.inf, None]
    assert evaluate(spark, casts.whole, numbers, "double") == [3, -(2**63), *[None] * 5]


def test_text_counts_match_python(spark):
    texts = random_texts([*"aè9_.' \n\r\t \u200b \x1c\x85\u0301😀𐐀ж½"])

    def compute_counts(column):
        counters = (
            text.count_lines,
            text.count_filled_lines,
            text.count_words,
            text.count_tokens,
        )
        return array(*[count(column) for count in counters])

    expected = [
        [
            value.count("\n") + 1,
            len(re.findall(r"(?m)^.*\S", value)),
            len(value.split()),
            len(re.findall(r"\w+|\S", value)),
        ]
        for value in texts
    ]
    assert evaluate(spark, compute_counts, [*texts, None]) == [*expected, [0, 0, 0, 0]]
    assert evaluate(spark, text.strip, texts) == [value.strip() for value in texts]


@pytest.mark.parametrize(
    ("part", "pattern"),
    [
        (titles.title_part, r"^(.+?)\s+by\s+"),
        (titles.artist_part, r" by (.+?)(?:\s*\(|$)"),
        (titles.featured_part, r"\(Ft\.\s*(.+?)\)\s*$"),
    ],
)
def test_title_parts_match_python_regex(spark, part, pattern):
    texts = random_texts(
        [" by ", "by", "(Ft.", "(", ")", "Zox", " ", " ", "\n", "\r", " "]
    )
    matches = [re.search(pattern, value) for value in texts]
    assert evaluate(spark, part, texts) == [
        match and match[1].strip() for match in matches
    ]


def test_values_with_leading_question_mark_or_trailing_whitespace_become_null(spark):
    values = ["?", "?41", " ", "it ", "it\n", "x?", "", " it", "a b", None]
    assert evaluate(spark, text.clear_placeholder, values) == [None] * 5 + values[5:]


def test_trailing_whitespace_is_detected_after_multibyte_characters(spark):
    texts = random_texts([*"aà…😀 \x85\u00a0\u2028\u3000\u200b"], longest=3)
    assert evaluate(spark, text.is_placeholder, texts) == [
        value[-1:].isspace() for value in texts
    ]


def test_credits_are_split_into_normalized_names(spark):
    credits = ["Zox, D\u2019Orz & d_orz", "A&B", " , ", None]
    assert evaluate(spark, titles.credited_names, credits) == [
        ["zox", "d'orz"],
        ["a&b"],
        [],
        [],
    ]


def test_means_are_formatted_without_negative_zero(spark):
    means = [1234.567, -0.001, -0.006, None]
    assert evaluate(spark, labels.about, means, "double") == [
        "~1234.57",
        "~0.00",
        "~-0.01",
        "~nan",
    ]


def test_one_hot_vector_has_at_most_one_nonzero_entry(spark):
    vectors = evaluate(
        spark, lambda position: one_hot_vector(position, 3, 0.5), [1, 3, 0], "int"
    )
    assert vectors == [[0.5, 0, 0], [0, 0, 0.5], [0, 0, 0]]


def test_titles_with_long_whitespace_runs_parse_in_linear_time(spark):
    spaces = " " * 100_000
    texts = [
        f"a{spaces}b by c{spaces}d (Ft.{spaces}e{spaces}",
        f"a by b (Ft.{spaces}c\n{spaces})",
    ]
    start_time = time.perf_counter()
    assert evaluate(spark, titles.title_part, texts) == [f"a{spaces}b", "a"]
    assert evaluate(spark, titles.artist_part, texts) == [f"c{spaces}d", "b"]
    assert evaluate(spark, titles.featured_part, texts) == [None, None]
    assert time.perf_counter() - start_time < 20


def test_multiline_featured_credits_match_python_regex(spark):
    texts = [
        x + ")"
        for x in random_texts(["(Ft.", "(Ft.", ")", "Zox", " ", "\n"], count=5000)
    ]
    matches = [re.search(r"\(Ft\.\s*(.+?)\)\s*$", value) for value in texts]
    assert evaluate(spark, titles.featured_part, texts) == [
        x and x[1].strip() for x in matches
    ]


def test_many_unclosed_featured_credits_parse_in_linear_time(spark):
    unclosed = "(Ft. a" * 100_000
    texts = [f"{unclosed}\nb)", f"{unclosed}\n(Ft. b)", f"{unclosed}(Ft.\n b)"]
    start_time = time.perf_counter()
    assert evaluate(spark, titles.featured_part, texts) == [None, "b", "b"]
    assert time.perf_counter() - start_time < 20

"""Tests for URL parsing, rules, features and the boosted-tree model. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.support import collect_by_id
from tunesift.llm.queries import URL_RULES, url_verdicts
from tunesift.llm.urls.lexical import lexical_features
from tunesift.llm.urls.model import UrlModel
from tunesift.llm.urls.verdicts import classify_urls, label_by_host_words
from tunesift.session import create_small_dataframe

# Each URL with its expected host, path, rule and verdict under a model that allows everything.
VERDICT_CASES = [
    (
        "http://A.Example.NET/en/X?q#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("https://example.net/de/", "example.net", "/de/", "net/", "block"),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net?x=/en/", "example.net", "", None, "allow"),
    ("x://net/", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://m.example.com/de/1", "m.example.com", "/de/1", "example.com/de/", "block"),
    ("http://m.example.com/DE/1", "m.example.com", "/DE/1", None, "allow"),
    ("http://É.org/fr/a\nb://c.net/", "É.org", "/fr/a\nb://c.net/", "org/fr/", "allow"),
    ("example.net/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def _make_labelled_urls(spark, seeds):
    def make_example(seed):
        rng = random.Random(seed)
        name = "".join(rng.choices("aeioulnrst", k=rng.randint(4, 9)))
        return rng.choice(
            [
                (f"https://{name}.test/{name}/{rng.randrange(99)}.html", False),
                (f"https://www.{name}.test/?page={rng.randrange(9)}", False),
                (f"https://{name}.lest/{name}/{rng.randrange(99)}.html", True),
                (
                    f"http://{rng.getrandbits(48):x}.test/a?b=1&c=2&d={rng.getrandbits(30)}",
                    True,
                ),
            ]
        )

    return create_small_dataframe(
        spark, map(make_example, seeds), "url string, blocked boolean"
    )


def test_parsing_and_longest_rule_match_handle_edge_cases_and_clashing_columns(spark):
    rows = [(doc_id, row[0], "old", "mine") for doc_id, row in enumerate(VERDICT_CASES)]
    urls_df = create_small_dataframe(
        spark, rows, "doc_id long, url string, host string, _features string"
    )
    actual = collect_by_id(
        classify_urls(urls_df, URL_RULES, UrlModel.fit(label_by_host_words(urls_df)))
    )
    columns = ("url", "host", "path", "rule", "verdict")
    assert [
        tuple(actual[doc_id][x] for x in columns) for doc_id in sorted(actual)
    ] == VERDICT_CASES
    assert {row["_features"] for row in actual.values()} == {"mine"}


def test_lexical_features(spark):
    def extract_features(url):
        return (
            spark.range(1)
            .withColumns(lexical_features(lit(url).cast("string")))
            .first()
        )

    row = extract_features("http://a-1.aa/b/c/?x=%20&y")
    assert (
        row.length,
        row.host_depth,
        row.path_depth,
        row.parameters,
        row.escapes,
    ) == (26, 2, 2, 2, 1)
    assert (row.host_digit_ratio, row.host_entropy) == pytest.approx((1 / 6, 1.792481))
    assert not any(extract_features(None))
    assert extract_features("http://" + "ab" * 50_000).host_entropy == 1.0


def test_model_learns_url_patterns_and_suffixes_and_scores_without_udfs_or_shuffles(
    spark,
):
    classified_df = classify_urls(
        _make_labelled_urls(spark, range(1000, 1500)),
        [],
        UrlModel.fit(_make_labelled_urls(spark, range(800))),
    )
    is_correct = (col("verdict") == "block") == col("blocked")
    assert classified_df.agg(avg(is_correct.cast("int"))).first()[0] >= 0.98
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "UDF", "Exchange")
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = _make_labelled_urls(spark, [])
    assert classify_urls(empty_df, URL_RULES, UrlModel.fit(empty_df)).collect() == []


def test_query_blocks_spam_hosts_with_no_matching_rule(spark, large_dir):
    rows = url_verdicts(spark, large_dir).where("rule IS NULL").collect()
    spam_words = ("casino", "bets", "spam", "pills", "adult", "ads-")
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all(
        (row.verdict == "block") == any(x in row.host for x in spam_words)
        for row in rows
    )

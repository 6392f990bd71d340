"""Allow or block URLs using the most specific matching rule, falling back to the model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    lit,
    split,
    struct,
    when,
)

from tunesift.llm.rows import named, unique_column_name
from tunesift.llm.urls.lexical import extract_host, extract_path
from tunesift.llm.urls.model import UrlModel

# Hostname keywords that indicate gambling, pornography, drug spam, piracy or tracking.
SPAM_WORDS = (
    "ads adult bet bets betting casino escort lottery phishing pills poker porn slots spam viagra "
    "warez xxx"
).split()


class Rule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def label_by_host_words(
    df: DataFrame, keywords: Sequence[str] = SPAM_WORDS, url_column: str = "url"
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: ``blocked`` if any host token is a keyword.

    The model uses a URL's structure rather than the keywords, so it also detects similar URLs that
    contain none of them.
    """
    url = named(url_column)
    keyword_array = lit(list(keywords)).cast("array<string>")
    is_blocked = arrays_overlap(split(extract_host(url), "[^a-z]+"), keyword_array)
    return df.select(url.alias("url"), is_blocked.alias("blocked"))


def _best_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    cases = []
    for rule in sorted(
        rules, key=lambda x: (-len(x.host + x.path), x.verdict != "block")
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        cases.append(when(host_matches & path.startswith(rule.path), result))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    df: DataFrame, rules: Sequence[Rule], model: UrlModel, url_column: str = "url"
) -> DataFrame:
    """Add ``block_probability``, ``host``, ``path``, ``rule`` and ``verdict`` in one projection.

    If no rule matches, ``rule`` is null and the URL is blocked when ``block_probability >= 0.5``. A
    URL that is null or lacks ``://`` has an empty host and path, and is classified like any other.
    """
    url = named(url_column)
    rule_column = unique_column_name(df, "_rule")
    model_verdict = when(col("block_probability") >= 0.5, "block").otherwise("allow")
    return (
        model.score(df, url_column)
        .withColumns({"host": extract_host(url), "path": extract_path(url)})
        .withColumn(rule_column, _best_matching_rule(col("host"), col("path"), rules))
        .withColumn("rule", col(rule_column)["rule"])
        .withColumn("verdict", coalesce(col(rule_column)["verdict"], model_verdict))
        .drop(rule_column)
    )

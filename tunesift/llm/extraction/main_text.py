"""Maximum-subsequence extraction (Pasternack and Roth, 2009).

Words get positive scores and tags get negative scores. The magnitude depends on how often tokens
of the same kind and context fall inside the article in labelled pages. The contiguous region with
the highest total score is the main text.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tunesift.llm.extraction.markup import Page, Token, read_page
from tunesift.llm.rows import slice_batches, text_or_empty, with_computed_columns
from tunesift.llm.sampling import bounded_sample
from tunesift.storage import stage

MAX_LABELLED_PAGES = 2_000

# Number of article words needed to offset a tag that never occurs in articles.
TAG_COST = 4.0
# Additive smoothing: each feature starts with this many observations at its prior probability.
PRIOR_PSEUDOCOUNT = 50

# Tags commonly used in body text.
_PROSE_TAGS = frozenset(
    "abbr b blockquote br cite code dd dl dt em figcaption figure h1 h2 h3 h4 h5 h6 i img li mark "
    "ol p pre q s small span strong sub sup u ul".split()
)
_COUNTS_SCHEMA = "zone string, kind string, name string, inside long, total long"

# A token's zone, kind (tag, word or link) and element name.
Feature = tuple[str, str, str]


def _token_zones(page: Page) -> Iterator[str]:
    """Yield each token's zone according to the markup: ``article``, ``outside`` or ``unmarked``.

    A class name only marks its own element and does not exclude the rest of the page. Only an
    ``article`` or ``main`` element defines where the text ends and, if it contains the headline,
    where it starts.
    """
    has_semantic_tag = page.article is not None and page.article.tag in (
        "article",
        "main",
    )
    outer_zone = (
        "outside" if has_semantic_tag and page.article.has_headline else "unmarked"
    )
    for token in page.tokens:
        if has_semantic_tag and token.element.in_article:
            outer_zone = "outside"
        yield "article" if token.element.in_article else outer_zone


def _token_feature(token: Token, zone: str) -> Feature:
    if token.tag:
        return zone, "tag", token.tag
    return zone, "link" if token.element.in_link else "word", token.element.block


def _prior_probability(zone: str, kind: str, name: str) -> float:
    """Return the prior probability that a token with this feature is part of the article."""
    if zone != "unmarked":
        return 0.999 if zone == "article" else 0.0001
    if kind == "link":
        return 0.9 if name == "h1" else 0.05
    if name in _PROSE_TAGS:
        return 0.95
    return 0.5 if kind == "word" or name == "a" else 0.05


@dataclass(frozen=True)
class TokenWeights:
    """Per-feature probabilities that a token is part of the article."""

    shares: Mapping[Feature, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_pages: int = MAX_LABELLED_PAGES
    ) -> TokenWeights:
        """Fit on a sample of at most ``max_pages`` rows of ``html`` and its main ``text``."""
        pages_df = labelled_df.select(
            text_or_empty("html").alias("html"), "text"
        ).filter("text != ''")
        counts_df = (
            bounded_sample(pages_df, max_pages, xxhash64("html"))
            .mapInArrow(_count_token_features, _COUNTS_SCHEMA)
            .groupBy("zone", "kind", "name")
            .sum("inside", "total")
        )
        probabilities = {}
        for *feature, inside, total in counts_df.collect():
            prior_count = PRIOR_PSEUDOCOUNT * _prior_probability(*feature)
            probabilities[tuple(feature)] = (inside + prior_count) / (
                total + PRIOR_PSEUDOCOUNT
            )
        return cls(probabilities)

    def scores(self, page: Page) -> Iterator[float]:
        """Yield a score for each token in the page.

        The article element's start tag is not penalized, as it would otherwise outweigh a short
        headline just before it.
        """
        start_tag_idx = (
            next((i for i, x in enumerate(page.tokens) if x.element.in_article), 0) - 1
        )
        for idx, (token, zone) in enumerate(zip(page.tokens, _token_zones(page))):
            feature = _token_feature(token, zone)
            prob = (
                1
                if idx == start_tag_idx
                else self.shares.get(feature) or _prior_probability(*feature)
            )
            yield TAG_COST * (prob - 1) if token.tag else token.words * prob


def _count_token_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count in-article and total occurrences of each token feature.

    Every token also counts as ``unmarked``, to train the weights for pages without article markup.
    """
    inside, total = Counter(), Counter()
    for batch in slice_batches(batches, "html"):
        for html, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
            page = read_page(html)
            start, stop = _labelled_region(page, set(text.split("\n\n")))
            for idx, (token, zone) in enumerate(zip(page.tokens, _token_zones(page))):
                occurrences = 1 if token.tag else token.words
                for feature in {
                    _token_feature(token, zone),
                    _token_feature(token, "unmarked"),
                }:
                    total[feature] += occurrences
                    inside[feature] += occurrences * (start <= idx < stop)
    if total:
        columns = zip(
            *[(*feature, inside[feature], total[feature]) for feature in total]
        )
        yield pa.record_batch(
            list(columns), names=["zone", "kind", "name", "inside", "total"]
        )


def _labelled_region(page: Page, article_blocks: set[str]) -> tuple[int, int]:
    """Return the token range that best matches the labelled blocks, including their tags."""
    matched_ids = {
        block for block, text in page.blocks().items() if text in article_blocks
    }
    start, stop = best_region(
        x.words if x.block in matched_ids else -x.words for x in page.tokens
    )
    if not stop:
        return 0, 0
    block_ids = [token.block for token in page.tokens]
    last = page.tokens[stop - 1]
    start, stop = bisect_left(block_ids, block_ids[start]), bisect_right(
        block_ids, last.block
    )
    return start, stop + any(
        x.tag == last.element.block for x in page.tokens[stop : stop + 1]
    )


def best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return ``(start, stop)`` of the maximum-sum subarray, using Kadane's algorithm.

    Ties go to the first, shortest subarray. Returns ``(0, 0)`` if no sum is positive.
    """
    max_sum = 0.0
    region = (0, 0)
    running_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, stop
        elif running_sum > max_sum:
            max_sum, region = running_sum, (start, stop)
    return region


def _join_block_texts(page: Page, tokens: Iterable[Token]) -> str:
    block_ids = {token.block for token in tokens}
    return "\n\n".join(
        text for block, text in page.blocks().items() if block in block_ids
    )


def main_text(html: str, weights: TokenWeights) -> str:
    """Return the blocks overlapping the highest-scoring region, separated by blank lines."""
    page = read_page(html)
    start, stop = best_region(weights.scores(page))
    return _join_block_texts(page, page.tokens[start:stop])


def self_labelled_pages(
    pages_df: DataFrame, html_column: str = "html", max_pages: int = MAX_LABELLED_PAGES
) -> DataFrame:
    """Build weakly supervised training data, using each page's article markup as its label.

    Returns ``html`` and ``text`` for a sample of at most ``max_pages`` pages. Pages without
    article markup get empty text.
    """

    def extract_labels(htmls: pa.Array) -> list:
        pages = map(read_page, htmls.to_pylist())
        return [
            [
                _join_block_texts(p, (t for t in p.tokens if t.element.in_article))
                for p in pages
            ]
        ]

    html_df = pages_df.select(text_or_empty(html_column).alias("html"))
    sample_df = bounded_sample(html_df, max_pages, xxhash64("html"))
    return stage(
        with_computed_columns(sample_df, col("html"), "text string", extract_labels)
    )


def extract_main_text(
    pages_df: DataFrame, weights: TokenWeights, html_column: str = "html"
) -> DataFrame:
    """Replace the HTML column with the extracted main ``text``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with two newlines. Null, empty and boilerplate-only pages produce an empty string.
    """

    def extract_batch(htmls: pa.Array) -> list:
        return [[main_text(html, weights) for html in htmls.to_pylist()]]

    return with_computed_columns(
        pages_df,
        text_or_empty(html_column),
        "text string",
        extract_batch,
        drop=[html_column],
    )

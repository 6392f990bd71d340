"""Gradient-boosted trees over lexical URL features, compiled into one SQL expression."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    from_json,
    lit,
    try_element_at,
    xxhash64,
)

from tunesift.llm.rows import named, text_or_empty, unique_column_name
from tunesift.llm.sampling import bounded_sample
from tunesift.llm.urls.lexical import lexical_features, extract_suffixes
from tunesift.storage import Workspace

MAX_LABELLED_URLS = 100_000
URLS_PER_TASK = 20_000

# Rarer suffixes are treated as unknown, since their rates would leak the labels of their few URLs.
MIN_SUFFIX_URLS = 20

_TREE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class SuffixRates:
    """Target encoding of common URL suffixes: block rates smoothed towards the overall rate."""

    overall: float
    by_kind: Mapping[str, Mapping[str, float]]

    @classmethod
    def fit(cls, examples: DataFrame) -> SuffixRates:
        """Compute the rates from a bounded DataFrame of ``url`` and ``label``."""
        overall = examples.agg(avg("label")).first()[0] or 0.0
        suffixes = extract_suffixes(col("url"))
        counts = (
            examples.withColumns(suffixes)
            .unpivot("label", list(suffixes), "kind", "suffix")
            .groupBy("kind", "suffix")
            .agg(F.sum("label"), count("*").alias("urls"))
            .filter(col("urls") >= MIN_SUFFIX_URLS)
        )
        by_kind: dict[str, dict[str, float]] = {kind: {} for kind in suffixes}
        for kind, suffix, num_blocked, num_urls in counts.collect():
            by_kind[kind][suffix] = (num_blocked + overall * MIN_SUFFIX_URLS) / (
                num_urls + MIN_SUFFIX_URLS
            )
        return cls(overall, by_kind)

    def features(self, url: Column) -> Column:
        """Build an array column of a URL's lexical features and suffix rates."""
        values = [feature.cast("double") for feature in lexical_features(url).values()]
        for kind, suffix in extract_suffixes(url).items():
            rates = from_json(
                lit(json.dumps(self.by_kind[kind])), "map<string, double>"
            )
            values.append(coalesce(try_element_at(rates, suffix), lit(self.overall)))
        return array(*values)


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier. ``probability_sql`` is a SQL template over the ``{features}`` array."""

    rates: SuffixRates
    probability_sql: str

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        *,
        trees: int = 16,
        depth: int = 4,
        max_urls: int = MAX_LABELLED_URLS,
    ) -> UrlModel:
        """Train on at most ``max_urls`` distinct rows of ``url`` and the boolean ``blocked``.

        Null labels are ignored. With only one class, the model always predicts that class; with no
        labels, it allows every URL.
        """
        label = col("blocked").cast("double").alias("label")
        valid_df = labelled_df.select(text_or_empty("url").alias("url"), label).dropna()
        estimator = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
        with Workspace(labelled_df.sparkSession) as workspace:
            examples = workspace.stage(
                bounded_sample(valid_df, max_urls, xxhash64("url", "label"))
            )
            rates = SuffixRates.fit(examples)
            if rates.overall in (0.0, 1.0):
                return cls(rates, f"{rates.overall}D")
            feature_vector = array_to_vector(rates.features(col("url"))).alias(
                "features"
            )
            train_df = workspace.stage(examples.select(feature_vector, "label"))
            gbt_model = estimator.fit(
                train_df.coalesce(1 + train_df.count() // URLS_PER_TASK)
            )
        margin = " + ".join(
            f"{weight}D * {_tree_sql(_TREE_LINE.finditer(tree.toDebugString))}"
            for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
        )
        return cls(rates, f"1 / (1 + exp(-2 * ({margin})))")

    def score(self, df: DataFrame, url_column: str = "url") -> DataFrame:
        """Add a ``block_probability`` column."""
        features_column = unique_column_name(df, "_features")
        return (
            df.withColumn(features_column, self.rates.features(named(url_column)))
            .withColumn(
                "block_probability",
                expr(self.probability_sql.format(features=features_column)),
            )
            .drop(features_column)
        )


def _tree_sql(nodes: Iterator[re.Match]) -> str:
    """Compile a tree's splits and leaves, given in pre-order, into nested SQL conditionals."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return f"({prediction}D)"
    return f"if({{features}}[{feature}] <= {threshold}D, {_tree_sql(nodes)}, {_tree_sql(nodes)})"

"""Noisy-OR toxicity model: each mention is independent evidence that its document is toxic."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tunesift.llm.rows import text_or_empty
from tunesift.llm.toxicity.mentions import Mention, MentionFinder, is_likely_obfuscated


@dataclass(frozen=True)
class ToxicityModel:
    """Estimates the probability that a document is toxic from its term mentions.

    ``exact`` and ``misspelled`` hold per-term probabilities, ``contexts`` scales them by the
    mention's context, and ``background`` is the base rate for documents with no mentions. A fuzzy
    match that may be an ordinary word is weighted by ``familiarity``, the probability that an
    ordinary word would be listed in ``harmless``. ``ambiguous`` terms use separate context rates
    when no other term occurs nearby.
    """

    exact: Mapping[str, float]
    misspelled: Mapping[str, float]
    harmless: frozenset[str]
    ambiguous: frozenset[str]
    contexts: Mapping[int, float]
    background: float
    familiarity: float

    def probability(self, mentions: Iterable[Mention]) -> float:
        """Combine mentions by noisy-OR, capping each context's contribution at its rate."""
        clean_probs: dict[int, float] = defaultdict(lambda: 1.0)
        for term, word, context in sorted(set(mentions)):
            confidence = 1.0 if is_likely_obfuscated(word, term) else self.familiarity
            weight = (
                self.exact[term] if word == term else confidence * self.misspelled[term]
            )
            clean_probs[context] *= 1 - weight
        adjusted_clean_probs = (
            1 - self.contexts[context] * (1 - p) for context, p in clean_probs.items()
        )
        return 1 - (1 - self.background) * math.prod(adjusted_clean_probs)

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``) without a shuffle.

        The score depends only on the text, which is the only column sent to Python workers. Null or
        empty texts get the background probability.
        """

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = MentionFinder(self.exact, self.harmless, self.ambiguous)
            for texts in batches:
                mentions = (finder.find(text.as_py()) for text in texts)
                yield pa.array(map(self.probability, mentions), pa.float64())

        scored_df = documents.withColumn(
            "score", arrow_udf(score_batches, "double")(text_or_empty(text_column))
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

"""Train a toxicity model on labelled documents: learn the lexicon, then fit its probabilities."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    inline,
    length,
    size,
    when,
    xxhash64,
)

from tunesift.llm.arrays import mix64
from tunesift.llm.rows import (
    TaskLocal,
    slice_batches,
    text_or_empty,
    with_computed_columns,
)
from tunesift.llm.sampling import bounded_sample
from tunesift.llm.toxicity.mentions import (
    AIMED,
    ALONE,
    QUOTED,
    REPORTED,
    WORD,
    MentionFinder,
)
from tunesift.llm.toxicity.model import ToxicityModel
from tunesift.llm.words import shingle_sets
from tunesift.session import arrow_schema
from tunesift.storage import Workspace, stage

MAX_LABELLED_DOCUMENTS = 40_000

# Common English insults that seed every lexicon. Training adds terms and can override these.
SEED_TERMS = (
    "asshole bastard bitch cretin dumbass fuck idiot imbecile jackass loser moron scum scumbag "
    "stupid"
).split()

# Minimum toxic document count and maximum length for a word to be added to the lexicon.
MIN_TERM_DOCUMENTS = 3
MAX_TERM_LETTERS = 40
# Prior log-odds that a word is a toxic term, and the toxic rate of documents containing such a term.
TERM_LOG_ODDS = -9.0
TERM_PRECISION = 0.97

_WORD_COUNTS_SCHEMA = "word string, toxic long, total long"


def labelled_texts(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_LABELLED_DOCUMENTS
) -> DataFrame:
    """Join ``text`` onto a sample of at most ``max_documents`` rows of ``doc_id`` and ``toxic``."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    sample_df = stage(
        bounded_sample(valid_labels, max_documents, xxhash64("doc_id", "toxic"))
    )
    return documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")


def fit_toxicity(
    labelled_df: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_documents: int = MAX_LABELLED_DOCUMENTS,
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` rows of ``text`` and ``toxic`` (0 or 1).

    Null labels are ignored. With no labels, the lexicon contains only the seed terms. Learned terms
    may have benign meanings, so their toxic rate in isolation is also estimated from the labels.
    """
    valid_df = labelled_df.select(
        text_or_empty("text").alias("text"), col("toxic").cast("int")
    ).dropna()
    with Workspace(labelled_df.sparkSession) as workspace:
        keyed_df = valid_df.withColumn("example", xxhash64("text", "toxic"))
        sample_df = workspace.stage(
            bounded_sample(keyed_df, max_documents, col("example"))
        )
        examples = sample_df.join(
            broadcast(workspace.stage(_copies(sample_df))), "example", "anti"
        )
        term_weights = _fit_term_weights(
            workspace.stage(_word_counts(examples)), seed_terms
        )
        ambiguous = frozenset(term_weights).difference(seed_terms)
        mentions = workspace.stage(_extract_mentions(examples, term_weights, ambiguous))

        is_strong_term = col("word").isin(
            [term for term, weight in term_weights.items() if weight >= 0.5]
        )
        strong_mentions = mentions.filter(is_strong_term)
        fuzzy_mentions = mentions.filter("word != term").join(
            strong_mentions, "example", "anti"
        )
        allowlist, misspelling_weights = _fit_misspelling_weights(
            fuzzy_mentions, term_weights, seed_terms
        )
        toxic, total = (
            examples.join(
                strong_mentions.select("example").distinct(), "example", "anti"
            )
            .agg(count_if(col("toxic") == 1), count("*"))
            .first()
        )
        background = (toxic + 0.1) / (total + 10)
        familiarity = total / (total + 1000)
        context_rates = _context_rates(strong_mentions)
    return ToxicityModel(
        term_weights,
        misspelling_weights,
        allowlist,
        ambiguous,
        context_rates,
        background,
        familiarity,
    )


def _copies(sample_df: DataFrame) -> DataFrame:
    """Find near-duplicates: examples that share a label and a MinHash band with a lower-ID example.

    Duplicates are not independent evidence: every rare word in a widely copied insult would
    otherwise look toxic.
    """

    def compute_bands(texts: pa.Array) -> list:
        shingles = shingle_sets(texts, 3)
        signatures = (
            [int(mix64(x ^ seed).min(initial=2**62)) for seed in range(8)]
            for x in shingles
        )
        return [[[x[band] ^ x[band + 4] for band in range(4)] for x in signatures]]

    bands_df = with_computed_columns(
        sample_df, col("text"), "bands array<long>", compute_bands, drop=["text"]
    )
    min_example_id = F.min("example").over(Window.partitionBy("toxic", "band"))
    return (
        bands_df.select("example", "toxic", explode("bands").alias("band"))
        .withColumn("first", min_example_id)
        .filter("example != first")
        .select("example")
        .distinct()
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Compute each word's document frequency among toxic documents and overall."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            toxic, total = Counter(), Counter()
            for text, label in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                words = set(WORD.findall(text.lower()))
                total.update(words)
                toxic.update(words if label else ())
            columns = [
                list(total),
                [toxic.get(word, 0) for word in total],
                list(total.values()),
            ]
            yield pa.record_batch(columns, schema)

    schema = arrow_schema(_WORD_COUNTS_SCHEMA)
    sums = (F.sum(name).alias(name) for name in ("toxic", "total"))
    return (
        examples.mapInArrow(count_words, _WORD_COUNTS_SCHEMA).groupBy("word").agg(*sums)
    )


def _fit_term_weights(counts: DataFrame, seed_terms: Sequence[str]) -> dict[str, float]:
    """Weight each term by its smoothed toxic rate times the posterior that it is a toxic term."""
    toxic_sum, total_sum = counts.agg(F.sum("toxic"), F.sum("total")).first()
    base_rate = ((toxic_sum or 0) + 1) / ((total_sum or 0) + 2)
    toxic = col("toxic")
    clean = col("total") - col("toxic")
    is_seed = col("word").isin(list(seed_terms))
    log_likelihood_ratio = toxic * math.log(TERM_PRECISION / base_rate)
    log_likelihood_ratio += clean * math.log((1 - TERM_PRECISION) / (1 - base_rate))
    posterior = when(is_seed, 1.0).otherwise(
        1 / (1 + exp(-log_likelihood_ratio - TERM_LOG_ODDS))
    )
    weight = posterior * (toxic + 4 * TERM_PRECISION) / (col("total") + 4)
    is_candidate = (toxic >= MIN_TERM_DOCUMENTS) & (length("word") <= MAX_TERM_LETTERS)
    terms = counts.filter(is_seed | is_candidate & (weight >= 0.1)).select(
        "word", weight
    )
    return dict.fromkeys(seed_terms, TERM_PRECISION) | dict(sorted(terms.collect()))


def _extract_mentions(
    examples: DataFrame, terms: Iterable[str], ambiguous: frozenset[str]
) -> DataFrame:
    finder = TaskLocal(lambda: MentionFinder(terms, ambiguous=ambiguous))

    def find_mentions(texts: pa.Array) -> list:
        return [[list(set(finder.get().find(text))) for text in texts.to_pylist()]]

    schema = "mentions array<struct<term: string, word: string, context: int>>"
    mentions_df = with_computed_columns(
        examples, col("text"), schema, find_mentions, drop=["text"]
    )
    return mentions_df.select("example", "toxic", inline("mentions"))


def _fit_misspelling_weights(
    fuzzy_mentions: DataFrame, term_weights: dict[str, float], seed_terms: Sequence[str]
) -> tuple[frozenset[str], dict[str, float]]:
    """Return an allowlist of benign fuzzy matches and each term's weight for unseen misspellings.

    As in Good-Turing estimation, spellings seen once serve as a proxy for unseen ones.
    """
    spellings = fuzzy_mentions.groupBy("term", "word").agg(
        avg("toxic"), count_distinct("example")
    )
    allowlist = set()
    toxic = Counter()
    total = Counter()
    for term, word, toxic_rate, num_documents in spellings.collect():
        if toxic_rate <= 0.5:
            allowlist.add(word)
        if num_documents == 1 or toxic_rate > 0.5:
            toxic[term] += toxic_rate * num_documents
            total[term] += num_documents
    pooled_rate = (toxic.total() + 0.8) / (total.total() + 1)
    misspelling_weights = {}
    for term, weight in term_weights.items():
        prior = 0.8 if term in seed_terms or not total[term] else pooled_rate
        misspelling_weights[term] = (
            weight * (toxic[term] + 2 * prior) / (total[term] + 2)
        )
    return frozenset(allowlist), misspelling_weights


def _prior_rate(context: int) -> float:
    """Return the prior probability that a term is abusive in the given context."""
    if context & QUOTED:
        return 0.1 if context & REPORTED else 0.4
    return 0.45 if context & REPORTED and not context & AIMED else 1.0


def _context_rates(mentions: DataFrame) -> dict[int, float]:
    """Estimate each context's smoothed toxic rate from documents whose mentions all share it."""
    documents = mentions.groupBy("example", "toxic").agg(
        collect_set("context").alias("contexts")
    )
    counts = (
        documents.filter(size("contexts") == 1)
        .groupBy(col("contexts")[0])
        .agg(F.sum("toxic"), count("*"))
    )
    rates = {context: _prior_rate(context) for context in range(2 * ALONE)}
    for context, toxic, total in counts.collect():
        rates[context] = (toxic + 5 * rates[context]) / (total + 5)
    return rates

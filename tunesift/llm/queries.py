"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    zip_with,
)

from tunesift.llm.bpe.codec import BpeCodec, round_trip
from tunesift.llm.extraction.main_text import (
    TokenWeights,
    extract_main_text,
    self_labelled_pages,
)
from tunesift.llm.jaccard.join import with_near_duplicate_components
from tunesift.llm.language_model.model import LanguageModel
from tunesift.llm.mixing import allocate, cyclic_weights, word_count
from tunesift.llm.rows import text_or_empty
from tunesift.llm.search.maxscore import quantize_vectors, top_k
from tunesift.llm.search.neighbours import nearest_neighbours
from tunesift.llm.search.vectors import select_valid_vectors
from tunesift.llm.suffixes.dedup import (
    deduplicated_bytes,
    with_repeated_spans_and_words,
)
from tunesift.llm.toxicity.model import ToxicityModel
from tunesift.llm.toxicity.training import fit_toxicity, labelled_texts
from tunesift.llm.urls.model import UrlModel
from tunesift.llm.urls.verdicts import Rule, classify_urls, label_by_host_words
from tunesift.storage import stage

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_production_codec(tokenizer_dir: str | None = None) -> BpeCodec:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return BpeCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document is in ``fold`` by the CRC32 of its id. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on 80% of the labels, holding out the rest for testing."""
    return fit_toxicity(labelled_texts(documents, labels.filter(~_in_fold(0, 5))))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return round_trip(documents, load_production_codec(), keep_ids=False)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages, TokenWeights.fit(self_labelled_pages(pages)))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for each embedding whose id is divisible by 20."""
    vectors = select_valid_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.filter(col("id") % 20 == 0), k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule, if any."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, UrlModel.fit(label_by_host_words(pages))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 integer inner products for each embedding whose id is divisible by 50."""
    quantized = quantize_vectors(
        select_valid_vectors(read_corpus_table(spark, data_dir, "embeddings")),
        scale=256,
    )
    return top_k(quantized, quantized.filter(col("id") % 50 == 0), k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation for a mixture the same size as the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes = stage(
        documents.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    allocated = allocate(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), col("size"))
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    scored = model.score(documents)
    return scored.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 6/7 of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, 7).alias("held_out")
    model = LanguageModel.fit(documents.filter(~held_out))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    score_columns = ("base_score", "score", "perplexity")
    return model.score(documents).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, *score_columns
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return with_near_duplicate_components(documents).select(
        "doc_id", "n_shingles", "component_id"
    )


def _total_length(starts: str, stops: str) -> Column:
    lengths = zip_with(starts, stops, lambda start, stop: stop - start)
    return aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the deduplicated text.

    A repeated passage of over 50 words can be shorter than 400 bytes. ``n_passages`` counts the
    maximal spans covered by such passages, whether or not they are removed, and ``n_passage_words``
    counts the words in those spans.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_repeated_spans_and_words(documents).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        _total_length("span_starts", "span_stops").alias("n_removed"),
        size("span_starts").cast("long").alias("n_spans"),
        sha2(deduplicated_bytes(), 256).alias("kept_sha256"),
        size("word_starts").cast("long").alias("n_passages"),
        _total_length("word_starts", "word_stops").alias("n_passage_words"),
    )

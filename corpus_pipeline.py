"""Five-stage pipeline that turns raw documents into tokenized training data.

Each stage reads the previous stage's output. All but the last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from tunesift.llm.bpe.codec import round_trip
from tunesift.llm.jaccard.join import remove_near_duplicates
from tunesift.llm.mixing import allocate, cyclic_weights, build_mixture, word_count
from tunesift.llm.queries import (
    SOURCE_WEIGHTS,
    load_production_codec,
    read_corpus_table,
    train_toxicity_model,
)
from tunesift.llm.rows import named
from tunesift.llm.suffixes.dedup import deduplicated_text, with_repeated_passages
from tunesift.storage import Workspace, stage


def _pack_other_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and pack the rest into a struct so they cannot be overwritten."""
    other_cols = [named(name) for name in docs.drop(*required_cols).columns]
    return docs.select(*required_cols, struct(*other_cols or [lit(0)]).alias("others"))


def _unpack_other_columns(
    packed_df: DataFrame, docs: DataFrame, *required_cols: str
) -> DataFrame:
    return packed_df.select(*required_cols, "others.*").select(
        *map(named, docs.columns)
    )


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after the text has been shortened."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored_df = model.score(_pack_other_columns(docs, "text"))
    return _unpack_other_columns(scored_df.filter(col("predicted") == 0), docs, "text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each group."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of over 50 words or at least 400 bytes.

    A document consisting entirely of repeated passages is kept with empty text.
    """
    spans_df = with_repeated_passages(_pack_other_columns(docs, "doc_id", "text"))
    return _update_char_count(
        _unpack_other_columns(
            spans_df.withColumn("text", deduplicated_text()), docs, "doc_id", "text"
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight, emitting one row per use of a document."""
    required_cols = "doc_id", "source", "text"
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    allocated_df = allocate(
        _pack_other_columns(docs, *required_cols), weights, word_count(col("text"))
    )
    return _update_char_count(
        _unpack_other_columns(build_mixture(allocated_df), docs, *required_cols)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs, plus digests of the IDs and the decoded text."""
    return round_trip(docs, load_production_codec())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, staging each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for stage_index, (_, transform) in enumerate(STAGES[:-1]):
            previous_docs, docs = docs, workspace.stage(transform(spark, docs, sf_dir))
            if stage_index:
                workspace.discard(previous_docs)
        return stage(STAGES[-1][1](spark, docs, sf_dir))

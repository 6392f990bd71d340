"""Mix sources according to target weights, with exact word counts.

Each source has a word budget, which is filled with as many full epochs as fit and then with
documents in pseudorandom hash order. A document's offset in that order is a distributed prefix sum:
each source is range-partitioned by key, each range is sorted independently, and the totals of the
preceding ranges are added. No task processes a whole source, and none is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tunesift.llm.rows import named, text_or_empty
from tunesift.operators.joins import lookup_join
from tunesift.operators.ranking import with_row_index
from tunesift.storage import stage

ROWS_PER_RANGE = 200_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALLOCATION_COLUMNS = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(text, lit(_WORD_PATTERN)).cast("long")


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = stage(documents.select(named(source_column).alias("source")).distinct())
    indexed = with_row_index(sources, [asc_nulls_last("source")], "place")
    weights = lit([float(weight) for weight in cycle])
    weight_index = (col("place") % len(cycle)).cast("int")
    return indexed.select("source", get(weights, weight_index).alias("weight"))


def with_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` to a materialized table of ``source_size`` and ``weight``.

    The budget, ``share`` times the total word count, is split by weight. Sources are capped at
    ``max_epochs``, and the excess is redistributed among the others until none exceeds its cap.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    budget = share * (sources.agg(F.sum(size)).first()[0] or 0)
    rate = 0.0
    while True:
        is_capped = weight * rate >= cap
        capped_total, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget - capped_total) / uncapped_weight) <= rate
        ):
            return sources.withColumn("target", least(weight * rate, cap))
        rate = next_rate


def allocate(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and ``taken`` (units allocated).

    ``weights`` has a ``weight`` per ``source``. Sources missing from it are allocated nothing, and
    null is treated as a regular source. ``size`` measures a row in words or tokens, with null
    treated as 0. Within a source, ``taken`` sums to the rounded target. Rows with duplicate or null
    ids are allocated individually. The documents are read twice and shuffled once.
    """
    spark = documents.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = max(n_partitions, math.ceil(documents.count() / ROWS_PER_RANGE))
    row_size = coalesce(size.cast("long"), lit(0))
    sort_key = xxhash64(lit(seed), named(id_column), row_size)
    rows = documents.select(
        struct(named(source_column).alias("name")).alias("source"),
        floor((sort_key / 2.0**64 + 0.5) * n_ranges).alias("range"),
        sort_key.alias("key"),
        row_size.alias("size"),
        struct(*map(named, documents.drop(*_ALLOCATION_COLUMNS).columns)).alias("row"),
    )
    range_offsets = _compute_range_offsets(rows, weights, share, max_epochs)

    range_window = Window.partitionBy("source", "range").orderBy("key")
    offset = col("start") + _exclusive_running_sum("size", range_window)
    budget = least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
        "long"
    )
    epoch_size = greatest("source_size", lit(1))
    partial_epoch_units = least("size", greatest(budget % epoch_size - offset, lit(0)))
    allocated_units = (
        call_function("div", budget, epoch_size) * col("size") + partial_epoch_units
    )
    joined = lookup_join(rows, range_offsets, ["source", "range"], salt_by="key")
    return joined.withColumn("taken", allocated_units).select(
        "row.*", *_ALLOCATION_COLUMNS
    )


def _exclusive_running_sum(column: str, window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - col(column)


def _compute_range_offsets(
    rows: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Return each range's start offset within its source, plus the source's size and target."""
    totals = stage(rows.groupBy("source", "range").agg(F.sum("size").alias("total")))
    source = struct(col("source").alias("name")).alias("source")
    sources = stage(
        totals.groupBy("source")
        .agg(F.sum("total").alias("source_size"))
        .join(
            weights.groupBy(source).agg(F.sum("weight").alias("weight")),
            "source",
            "left",
        )
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    start = _exclusive_running_sum(
        "total", Window.partitionBy("source").orderBy("range")
    )
    return stage(
        totals.withColumn("start", start)
        .join(with_source_targets(sources, share, max_epochs), "source")
        .select("source", "range", "start", "source_size", "target")
    )


def build_mixture(allocated: DataFrame, text_column: str = "text") -> DataFrame:
    """Expand documents allocated by ``word_count`` into one row per document and ``epoch``.

    Documents with no allocation are dropped. The document that exhausts a source's budget is
    truncated after its last allocated word.
    """
    size = col("size")
    allocated_words = col("taken")
    epochs = sequence(
        lit(0), call_function("div", allocated_words - 1, size).cast("int")
    )

    def truncate_to_words(n_words: Column) -> Column:
        words = regexp_extract_all(
            text_or_empty(text_column), lit(rf"\G[\x20\x09-\x0D]*+{_WORD_PATTERN}"), 0
        )
        truncated = array_join(F.slice(words, 1, n_words.cast("int")), "")
        return when(n_words >= size, named(text_column)).otherwise(truncated)

    return (
        allocated.filter(allocated_words > 0)
        .withColumn("epoch", explode(epochs))
        .withColumn(
            text_column, truncate_to_words(allocated_words - col("epoch") * size)
        )
    )

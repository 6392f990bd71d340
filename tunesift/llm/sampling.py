"""Bounded-size sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tunesift.llm.rows import unique_column_name


def bounded_sample(df: DataFrame, max_rows: int, sample_hash: Column) -> DataFrame:
    """Return one row for each of the ``max_rows`` smallest distinct values of ``sample_hash``.

    Only the hashes are sorted, so wide rows are never collected into a single task. Reruns return
    the same rows.
    """
    hash_column = unique_column_name(df, "_draw")
    hashed_df = df.withColumn(hash_column, sample_hash)
    cutoff = (
        hashed_df.select(hash_column)
        .distinct()
        .orderBy(hash_column)
        .limit(max_rows)
        .agg(F.max(hash_column))
        .first()[0]
    )
    return (
        hashed_df.filter(col(hash_column) <= lit(cutoff))
        .dropDuplicates([hash_column])
        .drop(hash_column)
    )

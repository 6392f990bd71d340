"""Column profiles: missing values, distinct values and date ranges."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    octet_length,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tunesift.functions.casts import parse_date, present
from tunesift.operators.cells import reindex_by_columns, map_cells_by_type
from tunesift.operators.partitioning import coalesce_splits

_DIGEST_BYTES = 32

# 2^14 buckets give a standard error of about 0.8% in at most 16 KB per column.
SKETCH_BUCKET_BITS = 14


def missing_counts(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return ``data_type``, ``n_rows`` and ``n_missing`` (null or NaN values) for each column."""

    def count_missing(cells_df: DataFrame, value: Column, data_type: str) -> DataFrame:
        return cells_df.groupBy("column_name").agg(
            count("*").alias("n_rows"),
            count_if(present(value, data_type).isNull()).alias("n_missing"),
        )

    return reindex_by_columns(
        df, columns, map_cells_by_type(df, columns, count_missing)
    )


def _hash_if_long(text: Column) -> Column:
    """Hash long strings with SHA-256 to avoid shuffling lyrics; cast short strings to binary."""
    digest = unhex(sha2(text, 8 * _DIGEST_BYTES))
    return when(octet_length(text) < _DIGEST_BYTES, text.cast("binary")).otherwise(
        digest
    )


def profile(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return each column's data type and exact row, missing, non-missing and distinct counts."""

    def count_values(cells_df: DataFrame, value: Column, data_type: str) -> DataFrame:
        group_key = (
            _hash_if_long(value) if data_type == "string" else present(value, data_type)
        )
        return (
            cells_df.groupBy("column_name", group_key.alias("value"))
            .count()
            .groupBy("column_name")
            .agg(
                F.sum("count").alias("n_rows"),
                F.sum(when(value.isNull(), col("count"))).alias("n_missing"),
                F.sum(when(value.isNotNull(), col("count"))).alias("n_present"),
                count(value).alias("n_distinct"),
            )
        )

    return reindex_by_columns(df, columns, map_cells_by_type(df, columns, count_values))


def estimate_distinct(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the exact ``n_present`` count and an ``approx_distinct`` estimate for each column.

    Shuffles HyperLogLog sketches rather than the values themselves.
    """

    def hash_values(cells_df: DataFrame, value: Column, data_type: str) -> DataFrame:
        non_missing_df = cells_df.filter(present(value, data_type).isNotNull())
        return non_missing_df.select("column_name", xxhash64(value).alias("hash"))

    estimate = hll_sketch_estimate(hll_sketch_agg("hash", SKETCH_BUCKET_BITS))
    stats_df = (
        map_cells_by_type(coalesce_splits(df), columns, hash_values)
        .groupBy("column_name")
        .agg(count("*").alias("n_present"), estimate.alias("approx_distinct"))
    )
    return reindex_by_columns(df, columns, stats_df).drop("data_type")


def date_summary(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the missing count, unparseable count and date range of each date string column."""

    def summarise_dates(cells_df: DataFrame, value: Column, _: str) -> DataFrame:
        return (
            cells_df.withColumn("date", parse_date(value))
            .groupBy("column_name")
            .agg(
                (count("*") - count("date")).alias("n_missing"),
                (count(value) - count("date")).alias("n_unreadable"),
                F.min("date").alias("earliest"),
                F.max("date").alias("latest"),
            )
        )

    return reindex_by_columns(
        df, columns, map_cells_by_type(df, columns, summarise_dates)
    ).drop("data_type")

"""Ranks and running totals that avoid sorting an entire table or group in a single task."""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id

from tunesift.operators.joins import lookup_join
from tunesift.storage import materialize

Order = Sequence[Column | str]


def first_rows(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their 1-based rank, ``place``, as the first column.

    ``order_by`` must define a total order.
    """
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def with_exclusive_prefix_sum(
    df: DataFrame,
    amount: Column,
    order_by: Order,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of the same ``within`` group.

    Rows are range-partitioned. Each partition computes a local running total, offset by the totals
    of earlier partitions, so a window holds at most one partition, or one row per partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumns(
            {"_range": spark_partition_id(), "_amount": amount.cast("bigint")}
        )
    )
    partition_keys = [*within, "_range"]

    def sum_preceding(window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_amount").over(running_window) - col("_amount")

    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *partition_keys,
            sum_preceding(Window.partitionBy(*within).orderBy("_range")).alias(
                "_start"
            ),
        )
    )
    prefix_sum = col("_start") + sum_preceding(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return partitioned_df.join(offsets_df, partition_keys).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def with_row_index(
    df: DataFrame, order_by: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based row index for each non-null ``within`` group.

    ``order_by`` must define a total order.
    """
    return with_exclusive_prefix_sum(df, lit(1), order_by, output_col, within)


def number_across_files(
    df: DataFrame, file_col: str, line_col: str, output_col: str
) -> DataFrame:
    """Add a global 0-based row index ordered by ``file_col`` and ``line_col``.

    Line numbers must be consecutive within each file. Only one row per file is sorted.
    """
    file_stats_df = df.groupBy(file_col).agg(
        count("*").alias("_rows"), F.min(line_col).alias("_first")
    )
    offsets_df = with_exclusive_prefix_sum(
        file_stats_df, col("_rows"), [file_col], "_before"
    ).select(file_col, (col("_before") - col("_first")).alias("_shift"))
    joined_df = lookup_join(
        df, materialize(offsets_df), [file_col], salt_by=line_col, how="inner"
    )
    return joined_df.select(
        *df.columns, (col(line_col) + col("_shift")).alias(output_col)
    )


def find_unused_range_start(used_ids_df: DataFrame, range_size: int) -> int:
    """Return the start of a range of ``range_size`` unused positive 64-bit IDs.

    The range starts right after the largest used ID, unless that would overflow.
    """
    used_id = used_ids_df[0]
    start = max(used_ids_df.agg(F.max(used_id)).first()[0] or 0, 0) + 1
    rng = random.Random(0)
    while (
        start + range_size >= 2**63
        or not used_ids_df.filter(used_id.between(start, start + range_size)).isEmpty()
    ):
        start = rng.randrange(1, 2**62)
    return start

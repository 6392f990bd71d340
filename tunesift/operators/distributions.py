"""Frequency tables and histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, get, lit

from tunesift.functions.casts import finite_or_null
from tunesift.operators.ranking import first_rows, with_row_index
from tunesift.session import create_small_dataframe


def value_counts(
    df: DataFrame, columns: Sequence[str], name: str = "n_rows"
) -> DataFrame:
    """Count the rows for each combination of values, treating null as a distinct value."""
    return df.groupBy(*columns).agg(F.count("*").alias(name))


def rank_by_frequency(
    counts_df: DataFrame, value_col: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank, ``place``, by descending count; break ties by value, nulls last."""
    ranked_df = with_row_index(
        counts_df, [desc(name), asc_nulls_last(value_col)], "place", within
    )
    return ranked_df.withColumn("place", (col("place") + 1).cast("int"))


def top_values(
    df: DataFrame, column: str, limit: int, name: str = "n_rows"
) -> DataFrame:
    """Return the ``limit`` most frequent non-null values with their rank in ``place``.

    Ties are broken by ascending value.
    """
    counts_df = value_counts(df.filter(col(column).isNotNull()), [column], name)
    return first_rows(counts_df, [desc(name), column], limit)


def bin_edges(low: float, high: float, max_bins: int) -> list[float]:
    """Return bin edges covering ``low`` to ``high``, spaced by 1, 2 or 5 times a power of ten.

    Uses the smallest such width that is at least ``(high - low) / max_bins``. The arithmetic uses
    exact decimal fractions, so that 0.3 falls on an edge when the width is 0.1.
    """
    start = Fraction(repr(low))
    end = Fraction(repr(high))
    width = Fraction(1)
    if end > start:
        min_width = (end - start) / max_bins
        magnitude = len(str(min_width.numerator)) - len(str(min_width.denominator)) - 1
        widths = (
            step * Fraction(10) ** power
            for power in count(magnitude)
            for step in (1, 2, 5)
        )
        width = next(candidate for candidate in widths if candidate >= min_width)
    first_index = math.floor(start / width)
    last_index = max(math.ceil(end / width), first_index + 1)
    return [float(index * width) for index in range(first_index, last_index + 1)]


def histogram(
    df: DataFrame, column: str, max_bins: int = 30, name: str = "n_rows"
) -> DataFrame:
    """Count the finite values per non-empty bin; only the last bin includes its upper edge."""
    values_df = df.select(finite_or_null(col(column)).alias("value")).dropna()
    low, high = values_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return create_small_dataframe(
            df.sparkSession, [], f"bin_start double, bin_end double, {name} long"
        )
    edges = bin_edges(low, high, max_bins)
    bin_index_sql = " + ".join(
        ["0", *(f"int(value >= {edge!r}D)" for edge in edges[1:-1])]
    )
    edges_array = lit(edges)
    return value_counts(
        values_df.selectExpr(f"{bin_index_sql} AS bin"), ["bin"], name
    ).select(
        get(edges_array, "bin").alias("bin_start"),
        get(edges_array, col("bin") + 1).alias("bin_end"),
        name,
    )

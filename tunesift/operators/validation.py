"""Data quality checks that report the cells or rows violating a rule."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tunesift.functions.casts import parse_number, present, to_number, to_whole
from tunesift.operators.cells import map_cells_by_type, union_all
from tunesift.session import create_small_dataframe


def missing_cells(df: DataFrame, key: str, columns: Collection[str]) -> DataFrame:
    """Return the ``key`` and ``column_name`` of every null or NaN cell."""

    def find_missing(cells_df: DataFrame, value: Column, data_type: str) -> DataFrame:
        return cells_df.filter(present(value, data_type).isNull()).drop("value")

    return map_cells_by_type(df, columns, find_missing, keep=[key])


def find_type_violations(
    df: DataFrame,
    key: str,
    *,
    text: Sequence[str] = (),
    numbers: Sequence[str] = (),
    whole_numbers: Sequence[str] = (),
) -> DataFrame:
    """Return the cells that don't match the expected type, with the first applicable ``reason``.

    The reasons are 'missing', 'not_numeric' and 'not_whole'.
    """
    parsers = {"missing": present, "not_numeric": to_number, "not_whole": to_whole}

    def find_violations(
        n_checks: int, cells_df: DataFrame, value: Column, data_type: str
    ) -> DataFrame:
        failures = [
            when(parse(value, data_type).isNull(), reason)
            for reason, parse in islice(parsers.items(), n_checks)
        ]
        checked_df = cells_df.select(
            key, "column_name", coalesce(*failures).alias("reason")
        )
        return checked_df.dropna(subset="reason")

    return union_all(
        map_cells_by_type(df, columns, partial(find_violations, n_checks), keep=[key])
        for n_checks, columns in enumerate((text, numbers, whole_numbers), start=1)
        if columns
    )


def find_range_violations(
    df: DataFrame,
    ranges: Mapping[str, tuple[int | None, int | None]],
    keep: Sequence[str],
) -> DataFrame:
    """Return ``column_name`` and ``bad_value`` for integers outside their column's inclusive range.

    Non-integer values are treated as unknown and are not reported.
    """
    dtypes = dict(df.dtypes)
    parsed_df = df.withColumns(
        {name: to_whole(col(name), dtypes[name]) for name in ranges}
    )
    out_of_range = {
        name: when((col(name) < lit(low)) | (col(name) > lit(high)), col(name))
        for name, (low, high) in ranges.items()
    }
    cells_df = parsed_df.withColumns(out_of_range).unpivot(
        keep, list(ranges), "column_name", "bad_value"
    )
    return cells_df.dropna(subset="bad_value")


def non_numeric_texts(
    df: DataFrame, columns: Sequence[str], count_col: str = "n_rows"
) -> DataFrame:
    """Count the occurrences, per column, of each non-null string that fails numeric parsing."""
    text = col("raw_value")
    return (
        df.unpivot([], list(columns), "column_name", "raw_value")
        .filter(text.isNotNull() & parse_number(text).isNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias(count_col))
    )


def check_ratio(
    df: DataFrame,
    key: str,
    ratio_col: str,
    numerator_col: str,
    denominator_col: str,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Report in ``passes`` whether each row's stored ratio matches the quotient of two counts.

    A missing ratio passes only if a count is also missing; a zero denominator never passes.
    """
    dtypes = dict(df.dtypes)
    numerator = to_whole(col(numerator_col), dtypes[numerator_col])
    denominator = to_whole(col(denominator_col), dtypes[denominator_col])
    actual = present(col(ratio_col), dtypes[ratio_col])
    expected = try_divide(numerator, denominator)
    is_expected_null = actual.isNull() & (numerator.isNull() | denominator.isNull())
    return df.select(
        key,
        actual.alias("stored_ratio"),
        expected.alias("expected_ratio"),
        coalesce(F.abs(actual - expected) <= tolerance, is_expected_null).alias(
            "passes"
        ),
    )


def pair_recounts(
    df: DataFrame, keep: list[str], recounts: Mapping[str, str]
) -> DataFrame:
    """Unpivot to ``recount``, ``stored_count`` and ``recounted``, retaining the ``keep`` columns.

    ``recounts`` maps each recomputed count column to its stored counterpart. Non-integer stored
    counts become null.
    """
    dtypes = dict(df.dtypes)
    pairs = [
        struct(
            lit(recount_col).alias("recount"),
            to_whole(col(stored_col), dtypes[stored_col]).alias("stored_count"),
            col(recount_col).alias("recounted"),
        )
        for recount_col, stored_col in recounts.items()
    ]
    return df.select(*keep, inline(array(*pairs)))


def summarise_recounts(pairs_df: DataFrame, recounts: Collection[str]) -> DataFrame:
    """Compute matches, mismatches and mean difference per recount from ``pair_recounts`` output."""
    stored_count = col("stored_count")
    recounted = col("recounted")
    stats_df = pairs_df.groupBy("recount").agg(
        count_if(recounted == stored_count).alias("matches"),
        count_if(recounted != stored_count).alias("mismatches"),
        count_if(stored_count.isNull()).alias("not_compared"),
        avg(recounted - stored_count.cast("double")).alias("mean_difference"),
    )
    names_df = create_small_dataframe(
        pairs_df.sparkSession, [(name,) for name in recounts], "recount string"
    )
    count_cols = ["matches", "mismatches", "not_compared"]
    return names_df.join(stats_df, "recount", "left").fillna(0, count_cols)


def is_mismatch(actual: Column, expected: Column) -> Column:
    """Return true if the values differ or either is null."""
    return coalesce(actual != expected, lit(True))


def find_mismatches(
    df: DataFrame, key: str, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Return a row per ``key`` and ``check_name`` where ``found`` doesn't match ``expected``."""
    pairs = [
        struct(
            lit(name).alias("check_name"),
            actual.alias("found"),
            expected.alias("expected"),
        )
        for name, (actual, expected) in checks.items()
    ]
    pairs_df = df.select(key, inline(array(*pairs)))
    return pairs_df.filter(is_mismatch(col("found"), col("expected")))

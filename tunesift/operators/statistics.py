"""Means, standard deviations and exact medians of many numeric columns at once.

Spark's built-in ``median`` collects every distinct value of a column in one task. This module uses
a quantile sketch to bracket the median, then examines only the few values inside the bracket.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    isnull,
    lit,
    percentile_approx,
    signum,
    stddev_pop,
    when,
)

from tunesift.functions.casts import finite_or_null, whole
from tunesift.functions.vectors import matrix_literal
from tunesift.operators.partitioning import coalesce_splits
from tunesift.session import create_small_dataframe

# The quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
MAX_BRACKET_VALUES = 20_000
_NARROWING_STEPS = 1_000

# Moments are computed at three scales so that, in one of them, squares neither overflow nor
# underflow. Dividing by a power of two loses no precision.
_UNITS = (2.0**-600, 1.0, 2.0**600)


@dataclass(frozen=True)
class Summary:
    """Statistics of a column's finite values.

    ``deviation`` is the population standard deviation.
    """

    n_present: int = 0
    n_missing: int = 0
    mean: float = 0.0
    deviation: float = 0.0
    all_whole: bool = True
    median: float | None = None

    def filled_with(self, fill_value: float) -> Summary:
        """Recompute the mean and standard deviation as if missing values were ``fill_value``."""
        n_rows = self.n_present + self.n_missing
        missing_rate = self.n_missing / max(n_rows, 1)
        half_delta = fill_value / 2 - self.mean / 2
        half_spread = math.hypot(
            self.deviation / 2, math.sqrt(missing_rate) * half_delta
        )
        half_mean = self.mean / 2 + missing_rate * half_delta
        half_stddev = math.sqrt(1 - missing_rate) * half_spread
        return Summary(n_rows, 0, 2 * half_mean, 2 * half_stddev)


@dataclass(frozen=True)
class _Bracket:
    """Lower and upper bounds on a column's median, with at most ``inside`` values between them."""

    n_values: int
    low: float
    high: float
    inside: float


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to rows of column ``index`` and ``value``, replacing non-finite values with null."""
    stack_args = ", ".join(
        f"{index}, double(`{name}`)" for index, name in enumerate(columns)
    )
    long_df = coalesce_splits(df.select(*columns)).selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (index, value)"
    )
    return long_df.withColumn("value", finite_or_null(col("value")))


def summarise(
    df: DataFrame, columns: Sequence[str], *, medians: bool = False
) -> dict[str, Summary]:
    """Compute a ``Summary`` per column in one scan; exact ``medians`` usually need one more."""
    values_df = _values(df, columns)
    value = col("value")
    margin = min(3 / SKETCH_ACCURACY, 0.5)
    median_bounds = percentile_approx(
        value, [0.5 - margin, 0.5 + margin], SKETCH_ACCURACY
    )
    stats_df = values_df.groupBy("index").agg(
        count(value).alias("n_present"),
        count_if(value.isNull()).alias("n_missing"),
        count(whole(value)).alias("n_whole"),
        array(*(avg(value / unit) for unit in _UNITS)).alias("means"),
        array(*(stddev_pop(value / unit) for unit in _UNITS)).alias("deviations"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (median_bounds if medians else lit(None)).alias("middle"),
    )
    summaries = dict.fromkeys(columns, Summary())
    brackets = {}
    for row in stats_df.collect():
        is_constant = row.low == row.high
        magnitude = max(-(row.low or 0), row.high or 0)
        unit_index = (magnitude > 2.0**-300) + (magnitude > 2.0**300)
        summaries[columns[row["index"]]] = Summary(
            n_present=row.n_present,
            n_missing=row.n_missing,
            mean=(
                (row.low or 0.0)
                if is_constant
                else row.means[unit_index] * _UNITS[unit_index]
            ),
            deviation=(
                0.0 if is_constant else row.deviations[unit_index] * _UNITS[unit_index]
            ),
            all_whole=row.n_whole == row.n_present,
        )
        if row.middle:
            # With few values the margin is less than one rank, so it cannot bracket the median.
            has_few_values = margin * row.n_present < 2
            low, high = (row.low, row.high) if has_few_values else row.middle
            n_inside = row.n_present * (1 if has_few_values else 3 * margin)
            brackets[row["index"]] = _Bracket(row.n_present, low, high, n_inside)
    for index, median in _exact_medians(values_df, brackets).items():
        summaries[columns[index]] = replace(summaries[columns[index]], median=median)
    return summaries


def _lookup_by_column(arrays: Mapping[int, Sequence[float]]) -> Column:
    """Look up the array for a long-format row's column ``index``, or null if there is none."""
    return get(
        matrix_literal([arrays.get(index) for index in range(max(arrays) + 1)]), "index"
    )


def _bracket_bounds(brackets: Mapping[int, _Bracket]) -> tuple[Column, Column]:
    bounds = _lookup_by_column(
        {index: (bracket.low, bracket.high) for index, bracket in brackets.items()}
    )
    return bounds[0], bounds[1]


def _find_median_groups(
    values_df: DataFrame, brackets: Mapping[int, _Bracket], group_key: Column
) -> dict[int, _Bracket]:
    """Count the bracketed values in ordered groups and keep the groups that contain the median."""
    value = col("value")
    low, high = _bracket_bounds(brackets)
    groups_pdf = (
        values_df.where(value <= high)
        .groupBy("index", when(value >= low, group_key).alias("group"))
        .agg(
            count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
        .toArrow()
        .to_pandas()
    )
    narrowed_brackets = {}
    for index, column_groups in groups_pdf.sort_values("low").groupby("index"):
        n_values = brackets[index].n_values
        median_ranks = [(n_values + 1) // 2, n_values // 2 + 1]
        median_groups = column_groups.iloc[
            np.unique(np.searchsorted(column_groups["n"].cumsum(), median_ranks))
        ]
        n_inside = median_groups["n"][
            median_groups["low"] < median_groups["high"]
        ].sum()
        bounds = float(median_groups["low"].min()), float(median_groups["high"].max())
        narrowed_brackets[index] = _Bracket(n_values, *bounds, n_inside)
    return narrowed_brackets


def _narrow_brackets(
    values_df: DataFrame, brackets: Mapping[int, _Bracket]
) -> dict[int, _Bracket]:
    """Narrow each bracket by splitting it at its quantiles; each cut point forms its own group."""
    value = col("value")
    probabilities = [step / _NARROWING_STEPS for step in range(_NARROWING_STEPS + 1)]
    quantiles_df = (
        values_df.where(value.between(*_bracket_bounds(brackets)))
        .groupBy("index")
        .agg(
            expr(
                f"percentile_approx(value, array{tuple(probabilities)}, {SKETCH_ACCURACY})"
            )
        )
    )
    cut_points = _lookup_by_column(dict(quantiles_df.collect()))
    group_key = aggregate(
        cut_points, lit(0.0), lambda acc, cut: acc + signum(value - cut)
    )
    return _find_median_groups(values_df, brackets, group_key)


def _exact_medians(
    values_df: DataFrame, brackets: dict[int, _Bracket]
) -> dict[int, float]:
    if not brackets:
        return {}
    while oversized := {
        i: bracket
        for i, bracket in brackets.items()
        if bracket.inside > MAX_BRACKET_VALUES
    }:
        brackets = brackets | _narrow_brackets(values_df, oversized)
    exact_brackets = _find_median_groups(values_df, brackets, col("value"))
    return {
        index: bracket.low / 2 + bracket.high / 2
        for index, bracket in exact_brackets.items()
    }


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts and an approximate median (0.01% rank error) per column in one scan."""
    stats_df = (
        _values(df, columns)
        .groupBy("index")
        .agg(
            count("value").alias("n_present"),
            count_if(isnull("value")).alias("n_missing"),
            percentile_approx("value", 0.5, SKETCH_ACCURACY).alias("approx_median"),
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession, enumerate(columns), "index int, column_name string"
    )
    return (
        names_df.join(stats_df, "index", "left")
        .drop("index")
        .fillna(0, ["n_present", "n_missing"])
    )

"""Imputation and standardization of numeric columns, fitted once and reusable on any table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, zip_with

from tunesift.functions.casts import finite_or_null
from tunesift.functions.vectors import matrix_literal
from tunesift.operators.statistics import Summary, summarise


@dataclass(frozen=True)
class Scale:
    """Z-score parameters for one column.

    Missing values are imputed with ``fill``, or remain null if it is None.
    """

    column: str
    mean: float
    deviation: float
    fill: float | None = None

    @classmethod
    def of(
        cls, column: str, summary: Summary, fill_value: float | None = None
    ) -> Scale:
        """Build a scale from the mean and population standard deviation after imputation.

        Constant columns use a standard deviation of 1.
        """
        if fill_value is not None:
            summary = summary.filled_with(fill_value)
        return cls(column, summary.mean, summary.deviation or 1.0, fill_value)

    def z_score(self) -> Column:
        """Return the standardized column."""
        return _z_score(
            _fill_missing(self.column, self.fill), lit(self.mean), lit(self.deviation)
        )


def _z_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Compute the z-score, halving both operands so that the subtraction cannot overflow."""
    return (value * 0.5 - mean * 0.5) / stddev * 2


def _fill_missing(column: str, fill_value: float | None) -> Column:
    value = finite_or_null(col(column))
    return value if fill_value is None else coalesce(value, lit(fill_value))


def median_fill(summary: Summary, *, keep_whole: bool = True) -> float | None:
    """Return the median, rounded half to even for integer-valued columns if ``keep_whole``."""
    if summary.median is not None and keep_whole and summary.all_whole:
        return float(round(summary.median))
    return summary.median


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute null, NaN and infinite values in ``columns`` with each column's exact median."""
    summaries = summarise(df, columns, medians=True)
    imputed_cols = {
        name: _fill_missing(name, median_fill(summary))
        for name, summary in summaries.items()
    }
    return df.withColumns(imputed_cols)


def fit_scales(df: DataFrame, columns: Sequence[str]) -> list[Scale]:
    """Fit scales that give the finite values of ``columns`` zero mean and unit variance."""
    return [Scale.of(name, summary) for name, summary in summarise(df, columns).items()]


def standardize(df: DataFrame, scales: Sequence[Scale]) -> DataFrame:
    """Replace columns with their z-scores."""
    return df.withColumns({scale.column: scale.z_score() for scale in scales})


def scaled_vector(scales: Sequence[Scale]) -> Column:
    """Return the z-scores of multiple columns as one array.

    Uses ``zip_with`` to loop over the array. With one expression per column, codegen would emit a
    single method too large for the JVM to compile, which runs ten times slower.
    """
    values = expr(
        f"array({', '.join(f'double(`{scale.column}`)' for scale in scales)})"
    )
    scale_params = matrix_literal(
        [(scale.fill, scale.mean, scale.deviation) for scale in scales]
    )

    def impute_and_scale(value: Column, params: Column) -> Column:
        return _z_score(
            coalesce(finite_or_null(value), params[0]), params[1], params[2]
        )

    return zip_with(values, scale_params, impute_and_scale)

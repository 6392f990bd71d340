"""Arithmetic on vectors held as ``array<double>`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    expr,
    lit,
    transform,
    when,
    zip_with,
)

# The mean of identical vectors can differ from them due to floating-point rounding, so squared
# distances within this tolerance are treated as zero.
ROUNDING_TOLERANCE = 1e-22


def matrix_literal(rows: Sequence[Sequence[float | None] | None]) -> Column:
    """Constant ``array<array<double>>``, handed to Spark in one call rather than one per number."""

    def row_to_sql(row: Sequence[float | None] | None) -> str:
        if row is None:
            return "NULL"
        literals = (
            "NULL" if number is None else f"double('{float(number)}')" for number in row
        )
        return f"array({', '.join(literals)})"

    return expr(
        f"CAST(array({', '.join(map(row_to_sql, rows))}) AS array<array<double>>)"
    )


def matrix_product(matrix: Sequence[Sequence[float]], vector: Column) -> Column:
    """Compute the dot product of ``vector`` with each row of a constant matrix."""

    def dot(row: Column) -> Column:
        products = zip_with(row, vector, lambda a, b: a * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return transform(matrix_literal(matrix), dot)


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance, returning exactly 0 within the rounding tolerance."""
    return aggregate(
        zip_with(left, right, lambda a, b: a - b),
        lit(0.0),
        lambda acc, diff: acc + diff * diff,
        lambda acc: when(acc > ROUNDING_TOLERANCE, acc).otherwise(0.0),
    )


def mean_vector(vector: Column, weight: Column) -> Column:
    """Aggregate a group's vectors into their weighted mean."""
    return vector_to_array(
        Summarizer.mean(array_to_vector(vector), weight.cast("double"))
    )


def one_hot_vector(position: Column, length: int, weight: float = 1.0) -> Column:
    """Build a one-hot vector with ``weight`` at the 1-based ``position``; 0 gives all zeros."""
    zero = lit(0.0)
    encoded = concat(
        array_repeat(zero, position - 1),
        array(lit(float(weight))),
        array_repeat(zero, length - position),
    )
    return when(position > 0, encoded).otherwise(array_repeat(zero, length))

"""Infer types for string columns with no declared schema by scanning all of their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, posexplode, when

from tunesift.functions.casts import parse_as, parse_flag, parse_number

# Strings that represent a missing value in text files.
_NULL_VALUES = ("", "NaN")


def null_if_missing(text: Column) -> Column:
    """Replace missing-value placeholders in ``text`` with null."""
    return when(~text.isin(*_NULL_VALUES), text)


def inferred_type(text: Column) -> Column:
    """Build an aggregate expression that returns the first type matching all non-null values.

    Types are tried in order: bigint, double, boolean, string. Only plain integers qualify as
    bigint, and an all-null column defaults to double.
    """
    integer_value = when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("bigint"))
    narrowest_type = when(count(text) == 0, "double")
    parsed_by_type = {
        "bigint": integer_value,
        "double": parse_number(text),
        "boolean": parse_flag(text),
    }
    for data_type, value in parsed_by_type.items():
        narrowest_type = narrowest_type.when(count(value) == count(text), data_type)
    return narrowest_type.otherwise("string")


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column of a materialized DataFrame to its inferred type."""
    string_columns = [null_if_missing(col(f"`{name}`")) for name in df.columns]
    unpivoted_df = df.select(posexplode(array(*string_columns)).alias("place", "text"))
    types = dict(
        unpivoted_df.groupBy("place").agg(inferred_type(col("text"))).collect()
    )
    typed_columns = (
        parse_as(column, types.get(index, "double"))
        for index, column in enumerate(string_columns)
    )
    return df.select(*typed_columns).toDF(*df.columns)

"""Ordinal and one-hot encoding of categorical and flag columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    greatest,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from tunesift.functions.codes import category_level, index_of
from tunesift.functions.vectors import one_hot_vector
from tunesift.operators.joins import lookup_join
from tunesift.operators.ranking import with_row_index
from tunesift.storage import materialize

logger = logging.getLogger(__name__)

MAX_LEVELS = 50

_INDICATOR_TYPE = "struct<column_name: string, feature: string, feature_value: double>"


@dataclass(frozen=True)
class Encoding:
    """A column's sorted levels, one-hot encoded if ``expanded`` and ordinal encoded otherwise."""

    column: str
    data_type: str
    levels: tuple[str, ...]
    expanded: bool

    @property
    def names(self) -> list[str]:
        """The feature name for each element of ``vector``."""
        if not self.expanded:
            return [self.column]
        return [f"{self.column}_{code}" for code in range(len(self.levels))]

    def code(self) -> Column:
        """Return the 0-based index of the row's level, or -1 if it was not seen during fitting."""
        return index_of(self.levels, category_level(col(self.column), self.data_type))

    def vector(self, weight: float = 1.0) -> Column:
        """Return this column's slice of the feature vector. Unseen levels encode as all zeros."""
        if self.expanded:
            return one_hot_vector(self.code() + 1, len(self.levels), weight)
        return array(greatest(self.code(), lit(0)).cast("double"))


def _distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    dtypes = dict(df.dtypes)
    levels_df = df.select(
        *[category_level(col(name), dtypes[name]).alias(name) for name in columns]
    )
    return levels_df.unpivot([], list(columns), "column_name", "level").distinct()


def with_ordinal_codes(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Add ``NAME_code`` for each column: the index of the row's level among the sorted levels.

    There is no limit on column cardinality.
    """
    dtypes = dict(df.dtypes)
    levels_df = _distinct_levels(df, columns)
    codes_df = materialize(
        with_row_index(levels_df, ["level"], "code", within=["column_name"])
    )
    for name in columns:
        lookup_df = codes_df.filter(col("column_name") == name).select(
            col("level").alias("_level"), col("code").alias(f"{name}_code")
        )
        keyed_df = df.withColumn("_level", category_level(col(name), dtypes[name]))
        df = lookup_join(keyed_df, lookup_df, ["_level"], salt_by=key).drop("_level")
    return df


def fit_encodings(
    df: DataFrame,
    categorical_cols: Sequence[str],
    flag_cols: Sequence[str],
    max_levels: int = MAX_LEVELS,
) -> list[Encoding]:
    """Fit an encoding to the distinct levels of each categorical and flag column.

    Flags with at most two levels are not one-hot encoded. Columns with more than ``max_levels``
    levels are dropped with a warning, so at most ``max_levels + 1`` are collected per column.
    """
    columns = [*categorical_cols, *flag_cols]
    dtypes = dict(df.dtypes)
    if not columns:
        return []
    level_rank = row_number().over(Window.partitionBy("column_name").orderBy("level"))
    levels_by_column = dict(
        _distinct_levels(df, columns)
        .withColumn("place", level_rank)
        .filter(col("place") <= max_levels + 1)
        .groupBy("column_name")
        .agg(sort_array(collect_list("level")))
        .collect()
    )
    encodings = []
    for name in columns:
        levels = tuple(levels_by_column.get(name, ()))
        if len(levels) > max_levels:
            logger.warning(
                "dropping column %s: it has more than %d levels", name, max_levels
            )
        else:
            is_one_hot = name in categorical_cols or len(levels) > 2
            encodings.append(Encoding(name, dtypes[name], levels, is_one_hot))
    return encodings


def one_hot_encode_long(
    df: DataFrame, key: str, encodings: Sequence[Encoding], weight: float = 1.0
) -> DataFrame:
    """One-hot encode in long format, emitting the active ``feature`` for each row and column."""

    def build_indicator(encoding: Encoding) -> Column:
        name = lit(encoding.column)
        code = encoding.code()
        if encoding.expanded:
            return struct(name, concat_ws("_", name, code), lit(weight)).cast(
                _INDICATOR_TYPE
            )
        return struct(name, name, code).cast(_INDICATOR_TYPE)

    indicators = array(*map(build_indicator, encodings)).cast(
        f"array<{_INDICATOR_TYPE}>"
    )
    return df.select(key, inline(indicators))

"""Unpivot wide tables so that one small query plan can check any number of columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tunesift.session import create_small_dataframe
from tunesift.sources.schemas import group_columns_by_type


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def map_cells_by_type(
    df: DataFrame,
    columns: Iterable[str],
    transform: Callable[[DataFrame, Column, str], DataFrame],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Call ``transform(cells_df, value, data_type)`` once per data type and union the results.

    ``cells_df`` has the ``keep`` columns, ``column_name`` and ``value``. Values keep their type,
    and each call reads only the columns of that type.
    """
    dtypes = dict(df.dtypes)
    return union_all(
        transform(
            df.unpivot(list(keep), names, "column_name", "value"),
            col("value"),
            data_type,
        )
        for data_type, names in group_columns_by_type(
            {name: dtypes[name] for name in columns}
        ).items()
    )


def reindex_by_columns(
    df: DataFrame, columns: Iterable[str], stats_df: DataFrame
) -> DataFrame:
    """Return ``stats_df`` with a row and ``data_type`` for each column, even if ``df`` is empty."""
    dtypes = dict(df.dtypes)
    columns_df = create_small_dataframe(
        df.sparkSession,
        [(name, dtypes[name]) for name in columns],
        "column_name string, data_type string",
    )
    count_columns = [
        name for name, data_type in stats_df.dtypes if data_type == "bigint"
    ]
    return columns_df.join(stats_df, "column_name", "left").fillna(0, count_columns)

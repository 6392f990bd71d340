"""Drop unused columns and incomplete rows, null out placeholders and narrow column types."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from tunesift.functions.casts import (
    FLOATING_TYPES,
    parse_number,
    present,
    to_number,
    to_whole,
)
from tunesift.functions.text import clear_placeholder, is_placeholder
from tunesift.operators.cells import reindex_by_columns, map_cells_by_type
from tunesift.sources.schemas import require_columns

# A string column with at most this many distinct values may be an encoded flag, so it is not cast.
MAX_FLAG_VALUES = 2


def drop_columns(
    df: DataFrame, columns: Collection[str], *, strict: bool = True
) -> DataFrame:
    """Drop ``columns`` from ``df``. If ``strict``, a missing column raises ``SchemaError``."""
    if strict:
        require_columns(df.columns, columns)
    return df.drop(*columns)


def is_complete(df: DataFrame, columns: Collection[str]) -> Column:
    """Return a predicate matching rows of ``df`` with no null or NaN in any of ``columns``."""
    dtypes = dict(df.dtypes)
    conditions = [f"`{name}` IS NOT NULL" for name in columns]
    conditions += [
        f"NOT isnan(`{name}`)" for name in columns if dtypes[name] in FLOATING_TYPES
    ]
    return expr(" AND ".join(conditions))


def drop_incomplete(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default).

    Unlike ``dropna``, this filter is pushed down to the scan.
    """
    return df.filter(is_complete(df, df.columns if columns is None else columns))


def clear_placeholders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace placeholders in ``columns`` with nulls and count them per row in ``n_cleared``."""
    n_cleared = sum(when(is_placeholder(col(name)), 1).otherwise(0) for name in columns)
    cleaned_columns = {name: clear_placeholder(col(name)) for name in columns}
    return df.withColumns({**cleaned_columns, "n_cleared": n_cleared})


def _missing_to_null(value: Column, data_type: str) -> Column:
    return (
        clear_placeholder(value) if data_type == "string" else present(value, data_type)
    )


def _narrowest_type(value: Column, data_type: str) -> Column:
    """Return an aggregate expression naming the narrowest type that fits all non-null values."""
    if data_type != "string" and data_type not in FLOATING_TYPES:
        return lit(data_type)
    numeric_value = (
        when(parse_number(value).isNotNull(), value) if data_type == "string" else value
    )
    integer_value = when(numeric_value.isNotNull(), to_whole(value, data_type))
    numeric_type = when(count(integer_value) == count(value), "bigint").otherwise(
        "double"
    )
    if data_type != "string":
        return numeric_type
    all_numeric = count(numeric_value) == count(value)
    exceeds_flag_limit = count_distinct(numeric_value) > MAX_FLAG_VALUES
    return when(all_numeric & exceeds_flag_limit, numeric_type).otherwise("string")


def infer_types(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Scan all rows and return ``stored_type``, ``inferred_type`` and ``n_missing`` per column.

    Placeholders and NaN count as missing. Numeric strings are inferred as numbers, and numeric
    columns with no fractional values as bigint.
    """

    def infer_cell_types(
        cells_df: DataFrame, value: Column, data_type: str
    ) -> DataFrame:
        return (
            cells_df.withColumn("value", _missing_to_null(value, data_type))
            .groupBy("column_name")
            .agg(
                _narrowest_type(value, data_type).alias("inferred_type"),
                count_if(value.isNull()).alias("n_missing"),
            )
        )

    stored_type = col("data_type")
    type_if_empty = when(stored_type.isin(*FLOATING_TYPES), "bigint").otherwise(
        stored_type
    )
    return reindex_by_columns(
        df, columns, map_cells_by_type(df, columns, infer_cell_types)
    ).select(
        "column_name",
        stored_type.alias("stored_type"),
        coalesce("inferred_type", type_if_empty).alias("inferred_type"),
        "n_missing",
    )


def apply_types(df: DataFrame, inferred_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the types from ``infer_types``, replacing missing values with nulls."""
    dtypes = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        value = _missing_to_null(col(name), dtypes[name])
        if inferred_types[name] == dtypes[name]:
            return value
        return (to_whole if inferred_types[name] == "bigint" else to_number)(
            value, dtypes[name]
        )

    return df.withColumns({name: cast_column(name) for name in inferred_types})

"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return left == right


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, in any order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_spark_type(sql_type[:-2])}>"
    return _SQL_TYPES.get(sql_type, sql_type.lower())


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on ``data_dir`` and return its schema, as Spark dtypes, and its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = connection.sql(query)
        types = [_spark_type(str(sql_type)) for sql_type in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same schema and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert actual.dtypes == expected_dtypes
    assert_rows_equal(actual, expected_rows)

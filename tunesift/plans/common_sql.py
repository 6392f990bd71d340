"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from tunesift.catalogue import MISDETECTED_ITALIAN

SPACES = r"\p{Z}\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}"
SPACE = f"[{SPACES}]"
LETTERS = r"\p{L}\p{N}_"


def literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(f"'{value}'" for value in values)


def union(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def nan_to_null(column: str, data_type: str) -> str:
    """Replace NaN with null. Parquet statistics omit NaN, which can make ``isnan`` unreliable."""
    if data_type != "double":
        return column
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def finite_or_null(expr: str) -> str:
    """Cast a number to double, returning null if it is not finite."""
    return f"if(isfinite({expr}::DOUBLE), {expr}::DOUBLE, NULL)"


def number(expr: str) -> str:
    """Parse a decimal string as a finite double, returning null if it is invalid."""
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = finite_or_null(f"try_cast(trim({expr}) AS DOUBLE)")
    return f"if(regexp_full_match({expr}, '{decimal_pattern}'), {parsed}, NULL)"


def bigint_or_null(expr: str, data_type: str = "double") -> str:
    """Cast a value to bigint, returning null if it is not an integer."""
    expr = number(expr) if data_type == "string" else expr
    return f"if({expr} = floor({expr}), try_cast({expr} AS BIGINT), NULL)"


def date(expr: str) -> str:
    """Parse a yyyy-MM-dd string as a date, returning null if it is invalid."""
    return rf"if(regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d'), try_cast({expr} AS DATE), NULL)"


def strip_whitespace(expr: str) -> str:
    """Remove leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def plain(expr: str) -> str:
    """Normalize non-breaking spaces and curly quotes to ASCII."""
    unicode_chars = "chr(160) || chr(8216) || chr(8217) || chr(8220) || chr(8221)"
    return f"translate({expr}, {unicode_chars}, ' ''''\"\"')"


def placeholder_to_null(expr: str) -> str:
    """Replace placeholder strings with null."""
    return rf"if(regexp_matches({expr}, '^\?|{SPACE}$'), NULL, {expr})"


def tally(condition: str) -> str:
    """Build an aggregate that counts the rows matching ``condition``."""
    return f"count(*) FILTER (WHERE {condition})"


YEAR = bigint_or_null("year", "string")
BAD_YEAR = f"(year IS NOT NULL AND NOT coalesce({YEAR} BETWEEN 1973 AND 2025, false))"
WRONG_LANGUAGE = f"coalesce(language IN ({literals(MISDETECTED_ITALIAN)}), false)"

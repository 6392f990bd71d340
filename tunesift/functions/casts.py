"""Safe casts from dirty data to numbers, booleans and dates. Invalid values become null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, regexp_extract, rint, when

FLOATING_TYPES = frozenset({"float", "double"})
INTEGRAL_TYPES = frozenset({"tinyint", "smallint", "int", "bigint"})

# Spark's casts also accept '12d', 'NaN' or '2020-1', so these patterns enforce stricter formats.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+([+-]?[0-9]++)(?:\.0*+)? *+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def finite_or_null(value: Column) -> Column:
    """Cast ``value`` to double, returning null for NaN or infinity."""
    number = value.cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return when(F.abs(number) < math.inf, number)


def whole(number: Column) -> Column:
    """Cast a double to bigint, returning null if it is fractional or overflows 64 bits."""
    return when(
        (number == rint(number)) & (number < 2.0**63), number.try_cast("bigint")
    )


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal with optional sign, fraction, exponent and space padding."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole(text: Column) -> Column:
    """Parse a string such as '2016' or '2016.0' as a bigint; plain digits keep full precision."""
    digits = regexp_extract(text, _INTEGER_PATTERN, 1)
    return when(digits != "", digits.try_cast("bigint")).otherwise(
        whole(parse_number(text))
    )


def parse_flag(text: Column) -> Column:
    """Parse 'true' or 'false' (case-insensitive) as a boolean."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


_PARSERS = {
    "double": parse_number,
    "bigint": parse_whole,
    "boolean": parse_flag,
    "date": parse_date,
}


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a string, double, bigint, boolean or date."""
    return text if data_type == "string" else _PARSERS[data_type](text)


def present(value: Column, data_type: str) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return when(~isnan(value), value) if data_type in FLOATING_TYPES else value


def to_number(value: Column, data_type: str) -> Column:
    """Convert a column of type ``data_type`` to a finite double."""
    return parse_number(value) if data_type == "string" else finite_or_null(value)


def to_whole(value: Column, data_type: str) -> Column:
    """Convert a column of type ``data_type`` to bigint."""
    if data_type in INTEGRAL_TYPES:
        return value.cast("bigint")
    return parse_whole(value) if data_type == "string" else whole(value.cast("double"))

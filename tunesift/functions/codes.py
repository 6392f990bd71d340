"""Recode and label categorical values."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, get, lit, when

MISSING_LEVEL = "<NA>"


def recode(value: Column, to_replace: Collection[str], replacement: str) -> Column:
    """Map values in ``to_replace`` to ``replacement``, leaving all others unchanged."""
    return when(value.isin(*to_replace), replacement).otherwise(value)


def lookup_group(value: Column, groups: Mapping[str, Collection[str]]) -> Column:
    """Return the name of the group containing ``value``, or null if there is none."""
    return coalesce(
        *[when(value.isin(*members), name) for name, members in groups.items()]
    )


def index_of(values: Sequence, value: Column, data_type: str = "string") -> Column:
    """Return the 0-based index of ``value`` in a short list, or -1 if not found."""
    return (
        array_position(lit(list(values)).cast(f"array<{data_type}>"), value).cast("int")
        - 1
    )


def value_at(values: Sequence, index: Column, data_type: str = "string") -> Column:
    """Return the element of a short list at the 0-based ``index``, or null if out of bounds."""
    return get(lit(list(values)).cast(f"array<{data_type}>"), index.cast("int"))


def as_text(value: Column, data_type: str) -> Column:
    """Cast ``value`` to string, formatting booleans as 'True' or 'False' and preserving nulls."""
    if data_type == "boolean":
        return when(value, "True").when(~value, "False")
    return value.cast("string")


def category_level(value: Column, data_type: str) -> Column:
    """A cell's category level: its text, with missing values as a level of their own."""
    return coalesce(as_text(value, data_type), lit(MISSING_LEVEL))

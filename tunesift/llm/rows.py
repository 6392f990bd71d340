"""Helpers for passing texts to Python in size-bounded batches and attaching results to rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tunesift.operators.joins import lookup_join
from tunesift.session import arrow_schema

SLICE_BYTES = 4 * 1024 * 1024

T = TypeVar("T")


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(named(name), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` chunks that exceed ``limit`` by less than their last item's size."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes or list items in ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        for start, stop in chunk_ranges(
            length_fn(values).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    fields_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    *,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns in ``fields_ddl`` by applying ``compute`` to each slice of ``source``."""
    added_schema = StructType.fromDDL(fields_ddl)
    passthrough_names = df.drop(*added_schema.names, *drop).columns
    passthrough_columns = [
        named(name).alias(f"_{i}") for i, name in enumerate(passthrough_names)
    ]
    input_df = df.select(*passthrough_columns, source.alias("source"))
    schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    arrow_types = arrow_schema(added_schema).types

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "source"):
            computed = map(pa.array, compute(batch["source"]), arrow_types)
            yield pa.record_batch([*batch.columns[:-1], *computed], names=schema.names)

    return input_df.mapInArrow(append_columns, schema).toDF(
        *passthrough_names, *added_schema.names
    )


class TaskLocal(Generic[T]):
    """A lazily initialized per-task value, such as a cache."""

    def __init__(self, factory: Callable[[], T]) -> None:
        self._make, self._value = factory, None

    def get(self) -> T:
        """Return this task's value, creating it on first access."""
        if self._value is None:
            self._value = self._make()
        return self._value


class KeyedTexts:
    """Document texts with a 64-bit join ``key``, for operators that shuffle texts separately.

    The key is the document id if all ids are unique and non-null. Otherwise it is a hash of id and
    text, so rows share a key only if they match on both.
    """

    def __init__(self, documents: DataFrame, id_column: str, text_column: str) -> None:
        ids = named(id_column)
        text = text_or_empty(text_column)
        self._documents = documents
        self.unique_ids = documents.agg(count("*") == count_distinct(ids)).first()[0]
        self.key = (
            ids.cast("long") if self.unique_ids else xxhash64(ids.isNull(), ids, text)
        )
        self.rows = documents.select(self.key.alias("key"), text.alias("text"))

    @property
    def distinct_rows(self) -> DataFrame:
        """The ``key`` and ``text`` rows, deduplicated to one row per key."""
        return self.rows if self.unique_ids else self.rows.distinct()

    def attach(self, results: DataFrame) -> DataFrame:
        """Join ``results``, a materialized table with at most one row per key, to the documents."""
        join_key = unique_column_name(self._documents, "_key")
        keyed = self._documents.withColumn(join_key, self.key).drop(
            *results.drop("key").columns
        )
        results = results.withColumnRenamed("key", join_key)
        packed = keyed.select(
            join_key, struct(*map(named, keyed.drop(join_key).columns)).alias("_row")
        )
        joined = lookup_join(packed, results, [join_key], salt_by=join_key)
        return joined.select("_row.*", *results.drop(join_key).columns)

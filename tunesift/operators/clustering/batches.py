"""Run NumPy code on the Arrow batches of a DataFrame."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.types import StructType

from tunesift.operators.partitioning import split_count
from tunesift.session import arrow_schema

# A columnar batch of rows. A column of equal-length arrays is stored as a matrix.
Batch = dict[str, np.ndarray]
State = TypeVar("State")

# Maximum number of partial results merged by any one task or by the driver.
FAN_IN = 32

_PACKED_COLUMN = "_arrow_batch"


def from_arrow(rows: pa.RecordBatch) -> Batch:
    """Convert a non-empty Arrow batch without nulls to NumPy columns, which may be read-only."""

    def convert(column: pa.Array) -> np.ndarray:
        if pa.types.is_list(column.type):
            return convert(column.flatten()).reshape(len(column), -1)
        return column.to_numpy(zero_copy_only=False)

    return {name: convert(rows[name]) for name in rows.schema.names}


def to_arrow(batch: Batch, schema: pa.Schema) -> pa.RecordBatch:
    """Convert the columns in ``schema`` to an Arrow batch; existing Arrow arrays are only cast."""

    def convert(column: np.ndarray | pa.Array) -> pa.Array:
        if isinstance(column, pa.Array):
            return column
        if column.ndim == 1:
            return pa.array(column)
        return to_list_array(column.ravel(), np.full(len(column), column.shape[1]))

    columns = [convert(batch[field.name]).cast(field.type) for field in schema]
    return pa.record_batch(columns, schema)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into one list per row, with the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def take(batch: Batch, rows: np.ndarray | slice) -> Batch:
    """Select rows from a batch by index, mask or slice."""
    return {name: column[rows] for name, column in batch.items()}


def concatenate(batches: Iterable[Batch]) -> Batch:
    """Concatenate one or more batches."""
    parts = list(batches)
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def rebatch(batches: Iterable[Batch], min_rows: int) -> Iterator[Batch]:
    """Combine batches so that all but the last have at least ``min_rows`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(next(iter(batch.values())))
        if n_rows >= min_rows:
            combined = concatenate(buffer) if len(buffer) > 1 else batch
            buffer = []
            n_rows = 0
            yield combined
    if buffer:
        yield concatenate(buffer)


def collect_batch(df: DataFrame) -> Batch:
    """Collect a non-empty DataFrame to the driver as one batch. The caller must bound its size."""
    return concatenate(
        from_arrow(record_batch)
        for record_batch in df.toArrow().to_batches()
        if len(record_batch)
    )


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the columns in ``columns_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def batch_column(
    compute: Callable[[Batch], np.ndarray | pa.Array],
    input_cols: Sequence[str],
    data_type: str,
) -> Column:
    """Compute a column batch by batch with an Arrow UDF. Only ``input_cols`` leave the JVM."""
    output_schema = arrow_schema(f"result {data_type}")

    def run(*columns: pa.Array) -> pa.Array:
        batch = from_arrow(pa.record_batch(list(columns), names=list(input_cols)))
        return to_arrow({"result": compute(batch)}, output_schema)["result"]

    return arrow_udf(run, data_type)(*input_cols)


def map_batches(
    df: DataFrame, transform: Callable[[Batch], Batch], schema: str | StructType
) -> DataFrame:
    """Apply ``transform`` to each batch, without a shuffle."""
    return flat_map_batches(df, lambda batch: [transform(batch)], schema)


def flat_map_batches(
    df: DataFrame,
    transform: Callable[[Batch], Iterable[Batch]],
    schema: str | StructType,
    min_rows: int = 1,
) -> DataFrame:
    """Rebatch to ``min_rows`` and map each batch to zero or more batches, without a shuffle."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(map(from_arrow, _unpack_batches(batches)), min_rows):
            yield from (to_arrow(result, output_schema) for result in transform(batch))

    return df.mapInArrow(process_partition, schema)


def pack_batches(df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch into one row, for tables that are materialized and read often.

    ``fold`` and ``flat_map_batches`` unpack the batches, so Spark need not convert the rows again.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in filter(len, batches):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="lz4")
            with pa.ipc.new_stream(
                sink, record_batch.schema, options=options
            ) as stream:
                stream.write_batch(record_batch)
            yield pa.record_batch({_PACKED_COLUMN: [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize_batches, f"{_PACKED_COLUMN} binary")


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record_batch in filter(len, batches):
        if record_batch.schema.names == [_PACKED_COLUMN]:
            yield from (
                unpacked
                for payload in record_batch[_PACKED_COLUMN]
                for unpacked in pa.ipc.open_stream(payload.as_py())
            )
        else:
            yield record_batch


def fold(
    df: DataFrame,
    aggregate: Callable[[Batch], State],
    merge: Callable[[State, State], State],
) -> State | None:
    """Reduce a materialized table, packed or not, to one bounded-size state; None if it is empty.

    States are merged by tree reduction and must contain only built-in and NumPy values.
    """

    def merge_and_serialize(states: Iterator[State]) -> Iterator[pa.RecordBatch]:
        if (first := next(states, None)) is not None:
            yield pa.record_batch(
                {"state": [pickle.dumps(reduce(merge, states, first))]}
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            aggregate(from_arrow(batch)) for batch in _unpack_batches(batches)
        )

    def merge_partial_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return merge_and_serialize(
            pickle.loads(payload.as_py())
            for batch in batches
            for payload in batch["state"]
        )

    states_df, n_partitions = df.mapInArrow(
        aggregate_partition, "state binary"
    ), split_count(df)
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        tagged_df = states_df.withColumn("origin", spark_partition_id())
        states_df = tagged_df.repartitionById(n_partitions, "origin").mapInArrow(
            merge_partial_states, "state binary"
        )
    partial_states = [pickle.loads(row.state) for row in states_df.collect()]
    return reduce(merge, partial_states) if partial_states else None

"""Block-wise cogrouping, used for all pairwise comparisons between points.

A block is a bounded set of *build* rows that one task holds in memory. Any number of *probe* rows
are streamed against it, and the task emits only aggregates: a count, a sum or a nearest neighbour.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, sequence
from pyspark.sql.types import StructType

from tunesift.operators.clustering.batches import (
    Batch,
    concatenate,
    from_arrow,
    to_arrow,
)
from tunesift.session import arrow_schema, get_task_slots

# Default number of build rows per block. Larger blocks shuffle fewer copies of each probe row;
# smaller blocks make fewer unnecessary comparisons.
BLOCK_ROWS = 4096
MAX_BLOCK_ROWS = 65_536

# Once all cores are busy, each task processes up to this many blocks sequentially.
BLOCKS_PER_TASK = 8

Kernel = Callable[[Batch, Iterator[Batch]], Iterator[Batch]]


class _BlockRun(NamedTuple):
    """Consecutive rows from the same block and side. ``visiting`` is True for the probe side."""

    block: int
    visiting: bool
    rows: Batch


def choose_block_rows(spark: SparkSession, n_rows: int) -> int:
    """Choose a block size for searches that probe most blocks, as high-dimensional searches do.

    The size grows with the table, up to a cap, to limit the replication of probe rows.
    """
    target_rows = math.ceil(n_rows / (1.5 * get_task_slots(spark)))
    return min(max(target_rows, BLOCK_ROWS), MAX_BLOCK_ROWS)


def cogroup_blocks(
    build_df: DataFrame,
    probe_df: DataFrame | None,
    n_blocks: int,
    kernel: Kernel,
    schema: str | StructType,
    stride: int = 1,
) -> DataFrame:
    """Run ``kernel(build_batch, probe_batches)`` once for each block that has build rows.

    Both inputs need a ``block`` column with values from 0 to ``n_blocks`` - 1. Build rows arrive
    in no particular order. Block ids within one task differ by a multiple of ``stride``.
    """
    output_schema = arrow_schema(schema)
    columns_by_side = {False: build_df.columns}
    combined_df = build_df.withColumn("_visiting", lit(False))
    if probe_df is not None:
        columns_by_side[True] = probe_df.columns
        # Pad with empty arrays: Spark's Arrow writer takes quadratic time on a run of null arrays.
        tagged_probe_df = probe_df.withColumns(
            {**_empty_array_columns(build_df, probe_df), "_visiting": lit(True)}
        )
        combined_df = combined_df.withColumns(_empty_array_columns(probe_df, build_df))
        combined_df = combined_df.unionByName(tagged_probe_df, allowMissingColumns=True)

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockRun]:
        for batch in filter(len, batches):
            block_ids, is_probe = from_arrow(
                batch.select(["block", "_visiting"])
            ).values()
            boundaries = np.flatnonzero(np.diff(block_ids) | np.diff(is_probe)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                projected = batch.select(columns_by_side[bool(is_probe[start])])
                yield _BlockRun(
                    block_ids[start], is_probe[start], from_arrow(projected[start:end])
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, block_runs in groupby(
            split_into_runs(batches), key=lambda run: run.block
        ):
            sides = groupby(block_runs, key=lambda run: run.visiting)
            is_probe_only, first_side_runs = next(sides)
            if not is_probe_only:
                build_batch = concatenate(run.rows for run in first_side_runs)
                probe_batches = (
                    run.rows for _, probe_runs in sides for run in probe_runs
                )
                yield from (
                    to_arrow(result, output_schema)
                    for result in kernel(build_batch, probe_batches)
                )

    min_tasks = min(n_blocks, 2 * get_task_slots(build_df.sparkSession))
    n_tasks = stride * math.ceil(max(min_tasks, n_blocks / BLOCKS_PER_TASK) / stride)
    partitioned_df = combined_df.repartitionById(n_tasks, col("block").cast("int"))
    return partitioned_df.sortWithinPartitions("block", "_visiting").mapInArrow(
        process_partition, schema
    )


def _empty_array_columns(
    source_df: DataFrame, target_df: DataFrame
) -> dict[str, Column]:
    array_columns = [
        name for name, data_type in source_df.dtypes if data_type.startswith("array")
    ]
    return {name: array() for name in array_columns if name not in target_df.columns}


def replicate_to_blocks(
    df: DataFrame, start: Column | int, n_blocks: int, stride: int = 1
) -> DataFrame:
    """Replicate each row to ``n_blocks`` blocks, from block ``start`` in steps of ``stride``."""
    first_block = lit(start).cast("int")
    last_block = first_block + (n_blocks - 1) * stride
    return df.withColumn(
        "block", explode(sequence(first_block, last_block, lit(stride)))
    )

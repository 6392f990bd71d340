"""Partition count tuning for very small and very large inputs, based on cluster size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tunesift.session import get_task_slots

SPLITS_PER_TASK = 32


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small stored table across all cores by its unique ``key``.

    A table with no more input splits than cores may be a single row group, which only one task can
    read. Larger tables are returned unchanged, without a shuffle.
    """
    task_slots = get_task_slots(df.sparkSession)
    return df if split_count(df) > task_slots else df.repartition(task_slots, key)


def coalesce_splits(df: DataFrame) -> DataFrame:
    """Coalesce a stored table to at most ``SPLITS_PER_TASK`` splits per task, without a shuffle.

    Each task sends one sketch per column to a reducer, so fewer tasks mean fewer sketches to merge.
    The task count still scales with table size, even if few executors are currently running.
    """
    min_partitions = math.ceil(split_count(df) / SPLITS_PER_TASK)
    return df.coalesce(max(min_partitions, 2 * get_task_slots(df.sparkSession)))


def split_count(df: DataFrame) -> int:
    """Return the number of input partitions of a stored table or a projection of one."""
    return df.rdd.getNumPartitions()

"""The input to every clustering operator: distinct vectors, weighted by row count.

Identical vectors always belong to the same cluster. Deduplicating them into one weighted point
keeps the clustering cost independent of how many duplicates a track has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tunesift.operators.clustering.batches import (
    Batch,
    State,
    batch_column,
    fold,
    pack_batches,
)
from tunesift.operators.clustering.geometry import nearest_centres
from tunesift.operators.joins import lookup_join
from tunesift.operators.partitioning import split_count, repartition_if_small
from tunesift.session import get_task_slots
from tunesift.storage import materialize


@dataclass(frozen=True)
class Points:
    """A checkpointed table of ``point_id``, ``weight``, ``features`` and optionally ``labels``.

    ``point_id`` is the smallest ``row_id`` among the rows a point represents. ``labels`` holds
    the point's cluster number in each of several clusterings.
    """

    frame: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Points:
        """Checkpoint a DataFrame that already has the points schema."""
        checkpointed_df = materialize(df)
        is_underpartitioned = 2 * split_count(checkpointed_df) <= get_task_slots(
            df.sparkSession
        )
        return cls(
            materialize(repartition_if_small(checkpointed_df, "point_id"))
            if is_underpartitioned
            else checkpointed_df
        )

    @classmethod
    def from_rows(cls, df: DataFrame) -> Points:
        """Deduplicate rows on every column except ``row_id`` into weighted points."""
        group_cols = [name for name in df.columns if name != "row_id"]
        point_id = F.min("row_id").alias("point_id")
        weight = F.count("*").alias("weight")
        return cls.of(df.groupBy(*group_cols).agg(point_id, weight))

    @cached_property
    def count(self) -> int:
        """The number of points."""
        return self.frame.count()

    @cached_property
    def _batches(self) -> DataFrame:
        """The points packed as Arrow batches, since fitting centres reads them hundreds of times."""
        return materialize(pack_batches(self.frame))

    def fold(
        self,
        aggregate: Callable[[Batch], State],
        merge: Callable[[State, State], State],
    ) -> State | None:
        """Reduce the points to one bounded-size state in a single pass; None if there are none."""
        return fold(self._batches, aggregate, merge)

    def row_owners(self, df: DataFrame) -> DataFrame:
        """Map each ``row_id`` in the DataFrame passed to ``from_rows`` to its ``point_id``."""
        duplicates_df = self.frame.filter(col("weight") > 1).select(
            "features", "point_id"
        )
        return lookup_join(df, duplicates_df, ["features"], salt_by="row_id").select(
            "row_id", coalesce("point_id", "row_id").alias("point_id")
        )


def with_nearest_centres(df: DataFrame, centre_sets: Sequence[np.ndarray]) -> DataFrame:
    """Add ``labels``: the index of the nearest centre in each set (lowest index on a tie)."""

    def assign_labels(batch: Batch) -> np.ndarray:
        labels = [
            nearest_centres(batch["features"], centres) for centres in centre_sets
        ]
        return np.reshape(labels, (-1, len(batch["features"]))).T

    return df.withColumn(
        "labels", batch_column(assign_labels, ["features"], "array<int>")
    )

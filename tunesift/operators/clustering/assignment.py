"""Assign rows to the nearest stored cluster centre."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, struct

from tunesift.operators.clustering.batches import (
    Batch,
    collect_batch,
    map_batches,
    take,
)
from tunesift.operators.clustering.blocks import (
    BLOCK_ROWS,
    replicate_to_blocks,
    cogroup_blocks,
)
from tunesift.operators.clustering.geometry import nearest_centres, squared_norms

ASSIGNMENTS_SCHEMA = "row_id long, cluster_no int, distance double"


def _assign_batch(centres: Batch, batch: Batch) -> Batch:
    centres = take(centres, np.argsort(centres["cluster_no"]))
    nearest = take(centres, nearest_centres(batch["features"], centres["centre"]))
    distance = np.sqrt(squared_norms(batch["features"] - nearest["centre"]))
    return {
        "row_id": batch["row_id"],
        "cluster_no": nearest["cluster_no"],
        "distance": distance,
    }


def _assign_probe_batches(centres: Batch, visitors: Iterator[Batch]) -> Iterator[Batch]:
    return (_assign_batch(centres, batch) for batch in visitors)


def assign_to_centres(
    df: DataFrame, centres: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the nearest ``cluster_no`` (lowest on a tie) and its ``distance`` per ``row_id``.

    Both are null if there are no centres. Centres that fit in one block are collected and sent to
    every task; otherwise, the rows are replicated to each block of centres.
    """
    centres = centres.select("cluster_no", "centre")
    n_blocks = math.ceil(centres.count() / block_rows)
    if n_blocks == 0:
        return df.selectExpr(
            "row_id", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        )
    if n_blocks == 1:
        centres_batch = collect_batch(centres)
        return map_batches(
            df, lambda batch: _assign_batch(centres_batch, batch), ASSIGNMENTS_SCHEMA
        )
    blocks_df = centres.withColumn("block", pmod(F.hash("cluster_no"), n_blocks))
    return (
        cogroup_blocks(
            blocks_df,
            replicate_to_blocks(df, 0, n_blocks),
            n_blocks,
            _assign_probe_batches,
            ASSIGNMENTS_SCHEMA,
        )
        .groupBy("row_id")
        .agg(F.min(struct("distance", "cluster_no")).alias("best"))
        .select("row_id", "best.cluster_no", "best.distance")
    )

"""Compute the connected components of several graphs at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tunesift.operators.joins import lookup_join
from tunesift.storage import stage

# A graph with at most this many edges (32 MB) is processed in a single task.
MAX_TASK_EDGES = 2_000_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on item pairs. ``roots`` and the result map each item to its set's minimum."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_layer_components(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = union_pairs(np.arange(len(nodes)), *indices.reshape(2, -1))
    layer = pa.repeat(edges["layer"][0], len(nodes))
    return pa.table({"layer": layer, "node": nodes, "root": nodes[roots]})


def connected_components(edges: DataFrame, _depth: int = 0) -> DataFrame:
    """Map each ``layer`` and ``node`` in materialized ``edges`` to its component's smallest node.

    An edge connects ``node`` and ``other`` within one layer. Large graphs are first reduced by
    randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the lowest hash, which removes a roughly constant fraction of the nodes for any topology.
    """
    n_layers, max_edges = (
        edges.groupBy("layer").count().agg(count("*"), F.max("count")).first()
    )
    if (max_edges or 0) <= MAX_TASK_EDGES:
        # Coalesce a single small graph so that one task can read it without a shuffle.
        graphs_df = edges.coalesce(1) if n_layers == 1 else edges
        return graphs_df.groupBy("layer").applyInArrow(
            _find_layer_components, "layer int, node long, root long"
        )

    endpoints = array("node", "other")
    hubs_df = stage(
        edges.select(
            "layer", explode(endpoints).alias("_node"), endpoints.alias("_ends")
        )
        .select("layer", col("_node").alias("node"), explode("_ends").alias("hub"))
        .groupBy("layer", "node")
        .agg(min_by("hub", xxhash64(lit(_depth), "hub")).alias("hub"))
    )
    contracted_df = _relabel_and_reverse_edges(
        stage(_relabel_and_reverse_edges(edges, hubs_df)), hubs_df
    )
    hub_edges_df = contracted_df.filter(col("node") != col("other")).select(
        "layer",
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    )
    hub_roots_df = connected_components(stage(hub_edges_df.distinct()), _depth + 1)
    hub_roots_df = stage(hub_roots_df.withColumnRenamed("node", "hub"))
    components_df = stage(
        lookup_join(hubs_df, hub_roots_df, ["layer", "hub"], salt_by="node").select(
            "layer", "node", coalesce("root", "hub").alias("hub")
        )
    )
    roots_df = stage(
        components_df.groupBy("layer", "hub").agg(F.min("node").alias("root"))
    )
    return lookup_join(
        components_df, roots_df, ["layer", "hub"], salt_by="node"
    ).select("layer", "node", "root")


def _relabel_and_reverse_edges(edges: DataFrame, hubs_df: DataFrame) -> DataFrame:
    """Replace ``node`` with its hub and swap the endpoints. Apply twice to relabel both."""
    return lookup_join(edges, hubs_df, ["layer", "node"], salt_by="other").select(
        "layer", col("other").alias("node"), col("hub").alias("other")
    )

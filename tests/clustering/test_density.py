"""Tests for neighbour counts, connected components and DBSCAN, sized to span multiple blocks."""

import numpy as np
import pytest
from tests.support.compare import assert_rows_equal
from tunesift.operators.clustering import components
from tunesift.operators.clustering.batches import concatenate, take
from tunesift.session import create_small_dataframe

RADII = (1.0, 1.5, 2.0, 9.0)


def _join_to_rows(points, rows_df, per_point_df):
    return points.row_owners(rows_df).join(per_point_df, "point_id").cache()


@pytest.mark.parametrize("max_task_edges", [40, 10_000])
def test_connected_components_of_path_star_and_disjoint_pairs(
    spark, monkeypatch, max_task_edges
):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", max_task_edges)
    path = [(0, node, node + 1) for node in range(-5, 150)]
    star = [(0, 999, leaf) for leaf in range(500, 600)]
    pairs = [(1, node + 1, node) for node in range(0, 60, 2)] * 2
    edges_df = create_small_dataframe(
        spark, path + star + pairs, "layer int, node long, other long"
    )
    expected = [
        *[(0, node, -5) for node in range(-5, 151)],
        *[(0, node, 500) for node in (*range(500, 600), 999)],
        *[(1, node, node - node % 2) for node in range(60)],
    ]
    assert_rows_equal(components.connected_components(edges_df), expected)

"""Format labels and values for the cluster reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_replace, when

NOISE_LABEL = -1
ALL_CLUSTERS = "All Clusters"


def cluster_name(cluster_id: Column) -> Column:
    """Format a cluster id as 'Cluster 3', 'Noise' for -1, or 'All Clusters' for a rollup null."""
    return (
        when(cluster_id.isNull(), ALL_CLUSTERS)
        .when(cluster_id == NOISE_LABEL, "Noise")
        .otherwise(format_string("Cluster %d", cluster_id))
    )


def about(mean: Column) -> Column:
    """Format a mean as '~1.25'. Negative zero becomes '~0.00' and null becomes '~nan'."""
    text = regexp_replace(format_string("~%.2f", mean), r"\A~-0\.00\z", "~0.00")
    return when(mean.isNull(), "~nan").otherwise(text)


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. '83%'."""
    return format_string("%.0f%%", fraction * 100.0)


def format_with_note(value: Column, note: Column) -> Column:
    """Append a note in parentheses to a value, e.g. 'it (83%)'."""
    return format_string("%s (%s)", value, note)

"""Metrics observed during query execution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def observe_metrics(
    df: DataFrame, observation: Observation | None, **metrics: Column
) -> DataFrame:
    """Collect ``metrics`` into ``observation``, if given, in the same pass that computes ``df``."""
    if observation is None:
        return df
    return df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )

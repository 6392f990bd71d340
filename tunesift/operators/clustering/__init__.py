"""Clustering, cluster validation and cluster explanation.

Spark partitions, shuffles and aggregates the points; within a task, NumPy processes one bounded
batch or block at a time. Point pairs are never materialized as rows.
"""

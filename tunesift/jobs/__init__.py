"""Batch jobs. Each reads a data directory, publishes its output tables and returns the main one.

A job is called as ``job(spark, data_dir, output_dir)``. Rerunning with the same output directory
replaces the published version; see ``sources.outputs`` for details.
"""

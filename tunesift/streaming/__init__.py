"""Streaming jobs that incrementally update tables as files arrive.

Each job is called as ``stream(spark, data_dir, output_dir)``. It processes all available input in
the data folder in micro-batches of bounded size and returns its output table. When rerun with the
same output folder, after a failure or on a schedule, it resumes from its checkpoint.
"""

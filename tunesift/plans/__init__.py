"""Catalogue queries built from the operators.

Each query takes a SparkSession and a data directory and returns a DataFrame. Steps shared with
jobs are also exposed as DataFrame transformations. Modules ending in ``_sql`` contain DuckDB
reference implementations of the corresponding queries, which the tests compare against.
"""

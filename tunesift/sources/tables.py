"""Readers for catalogue tables, stored in a data folder as ``NAME.parquet`` or ``NAME.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunesift.sources import files, schemas
from tunesift.sources.delimited import read_delimited


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: schemas.Columns,
    *,
    exact: bool = False,
) -> DataFrame:
    """Read a table from a file or a folder of files, using its declared schema.

    Raises ``SchemaError`` on missing columns, and also on extra columns if ``exact`` is set.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if not files.exists(spark, parquet_path) and files.exists(spark, csv_path):
        return read_delimited(spark, csv_path, columns, exact=exact)
    source_df = spark.read.parquet(parquet_path)
    schemas.require_columns(source_df.columns, columns, exact=exact)
    return spark.read.schema(schemas.to_ddl(columns)).parquet(parquet_path)


def read_tracks(
    spark: SparkSession, data_dir: str, *, exact: bool = False
) -> DataFrame:
    """Read the scraped track catalogue: ``row_id`` and the 45 source columns."""
    return read_table(spark, data_dir, "tracks", schemas.TRACKS, exact=exact)


def read_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the artists table, leaving date columns as unparsed strings."""
    return read_table(spark, data_dir, "artists", schemas.ARTISTS)


def read_artist_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only each artist's id and region. The table's other columns may be missing."""
    required_columns = {name: schemas.ARTISTS[name] for name in ("id_author", "region")}
    return read_table(spark, data_dir, "artists", required_columns)


def read_track_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the precomputed cluster labels for the tracks; cluster -1 is noise."""
    return read_table(spark, data_dir, "track_groups", schemas.TRACK_GROUPS)


def read_deliveries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``track_files`` or ``artist_files``, where each row holds one whole delivered file."""
    return read_table(spark, data_dir, name, schemas.DELIVERIES)

"""Jobs that repair the catalogue and infer the narrowest type for each of its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from tunesift import catalogue
from tunesift.operators.cleaning import apply_types, infer_types
from tunesift.plans.repair import WATCHED_COLUMNS, repair_tracks
from tunesift.plans.swearing import collect_lexicons
from tunesift.session import create_small_dataframe
from tunesift.sources import schemas
from tunesift.sources.outputs import get_output_folder
from tunesift.sources.tables import read_tracks


def tracks_repair_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair punctuation, languages, integers and swear-word columns, and return those columns.

    Publishes ``tracks`` with all columns, ``lexicons`` and ``changes``.
    """
    tracks = read_tracks(spark, data_dir)
    observation = Observation()
    with get_output_folder(spark, output_dir, "tracks_repair_job").replace() as run:
        lexicons = run.write("lexicons", collect_lexicons(tracks))
        run.write("tracks", repair_tracks(tracks, lexicons, observation))
        change_counts = [
            (name, observation.get.get(name, 0)) for name in WATCHED_COLUMNS
        ]
        run.write(
            "changes",
            create_small_dataframe(
                spark, change_counts, "column_name string, n_changed long"
            ),
        )
    return run.read("tracks").select(
        "row_id",
        *catalogue.PUNCTUATED_COLUMNS,
        "language",
        *catalogue.INTEGER_COLUMNS,
        *catalogue.SWEAR_LIST_COLUMNS.values(),
        *catalogue.SWEAR_COUNT_COLUMNS.values(),
    )


def infer_column_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the narrowest type that fits all values of each source column.

    Publishes ``column_types``, and ``tracks`` cast to those types with missing values as nulls.
    """
    tracks = read_tracks(spark, data_dir)
    with get_output_folder(spark, output_dir, "infer_column_types").replace() as run:
        column_types = run.write(
            "column_types", infer_types(tracks, schemas.TRACK_SOURCE)
        )
        type_by_column = dict(
            column_types.select("column_name", "inferred_type").collect()
        )
        run.write("tracks", apply_types(tracks, type_by_column))
    return run.read("column_types")

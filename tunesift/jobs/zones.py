"""Jobs that export the macro-zone modelling table, and train and evaluate the zone models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tunesift.operators.cells import union_all
from tunesift.operators.cleaning import drop_incomplete
from tunesift.operators.evaluation import classification_report
from tunesift.operators.profiling import missing_counts
from tunesift.plans.zone_models import (
    rename_confusion_columns,
    predict_zones,
    build_test_confusion_matrix,
)
from tunesift.plans.zones import REQUIRED_COLUMNS, ModelTable, count_attrition
from tunesift.session import run_concurrently
from tunesift.sources.delimited import read_export, write_export
from tunesift.sources.outputs import get_output_folder
from tunesift.sources.tables import read_artist_regions, read_tracks

EXPORT_FILE = "model_rows.csv"


def _stage_counts(
    tracks: DataFrame, artists: DataFrame, table: ModelTable
) -> DataFrame:
    """Count rows and missing values per column, before and after each filtering step."""
    model_inputs = tracks.select(*REQUIRED_COLUMNS)
    stages = {
        "artists": artists,
        "artists with a region": drop_incomplete(artists),
        "tracks": model_inputs,
        "complete tracks": drop_incomplete(model_inputs),
        "modelling table": table.rows,
    }
    return union_all(
        missing_counts(df, df.columns).select(lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )


def zone_model_export_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the modelling table as CSV, then read the export back and return it.

    Publishes ``model_rows.csv``, ``stage_counts`` and ``attrition``.
    """
    tracks = read_tracks(spark, data_dir)
    artists = read_artist_regions(spark, data_dir)
    table = ModelTable.of(tracks, artists)
    with get_output_folder(spark, output_dir, "zone_model_export_job").replace() as run:
        run_concurrently(
            spark,
            lambda: write_export(table.rows, run.path(EXPORT_FILE)),
            lambda: run.write("stage_counts", _stage_counts(tracks, artists, table)),
            lambda: run.write("attrition", count_attrition(tracks, artists)),
        )
    return read_export(spark, run.path(EXPORT_FILE), table.rows.schema)


def zone_prediction_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train logistic regression and a random forest, and return both predictions for each track.

    Publishes ``predictions``, and ``confusion_matrix`` and ``scores`` for the held-out tracks.
    """
    predicted = predict_zones(ModelTable.load(spark, data_dir))
    with get_output_folder(spark, output_dir, "zone_prediction_job").replace() as run:
        predictions = run.write("predictions", predicted)
        matrix = build_test_confusion_matrix(predictions)
        run.write_all(
            {
                "confusion_matrix": rename_confusion_columns(matrix),
                "scores": classification_report(matrix),
            }
        )
    return run.read("predictions")

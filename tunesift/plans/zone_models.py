"""Predict an artist's macro-zone from a track's lyric and audio features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tunesift.catalogue import MODEL_FEATURES, SEED
from tunesift.operators.classifiers import Forest, Logistic, TrainingSet
from tunesift.operators.cleaning import drop_incomplete
from tunesift.operators.clustering.importance import ranked_features
from tunesift.operators.evaluation import classification_report, confusion_matrix
from tunesift.operators.sampling import with_train_test_split
from tunesift.operators.scaling import fit_scales, scaled_vector
from tunesift.plans.zones import (
    ModelTable,
    has_finite_features,
    cast_numeric_features,
    with_artist_zone,
)
from tunesift.session import run_concurrently
from tunesift.sources.tables import read_artist_regions, read_tracks

TEST_FRACTION = 0.2

_PREDICTION_COLUMNS = {"logistic": "logistic_zone", "forest": "forest_zone"}


def split_and_scale_features(table: ModelTable) -> DataFrame:
    """Assign usable rows a train/test ``split`` and scale ``features`` with training statistics."""
    split_df = with_train_test_split(table.usable, "row_id", TEST_FRACTION, SEED)
    scales = fit_scales(split_df.filter(col("split") == "train"), MODEL_FEATURES)
    return split_df.select(
        "row_id", "zone", "split", scaled_vector(scales).alias("features")
    )


def split_and_scale_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the modelling rows, split them exactly 80/20 and scale with training statistics."""
    return split_and_scale_features(ModelTable.load(spark, data_dir))


def _build_training_set(split_df: DataFrame) -> TrainingSet:
    return TrainingSet.of(split_df.filter(col("split") == "train"), "row_id", "zone")


def _train_and_predict(split_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit both models on the training split and add their predictions to ``scoring_df``."""
    training_set = _build_training_set(split_df)
    logistic, forest = run_concurrently(
        split_df.sparkSession,
        lambda: Logistic.fit(training_set),
        lambda: Forest.fit(training_set, seed=SEED),
    )
    predictions = forest.predict(
        logistic.predict(scoring_df, "logistic_zone"), "forest_zone"
    )
    return predictions.drop("features", "probability")


def predict_zones(table: ModelTable) -> DataFrame:
    """Fit both models on the training split and predict the zone of every usable row."""
    split_df = split_and_scale_features(table)
    return _train_and_predict(split_df, split_df)


def _filter_test_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(col("split") == "test")


def _build_confusion_matrix(
    labelled_df: DataFrame, predictions: DataFrame
) -> DataFrame:
    zones = [row.zone for row in labelled_df.select("zone").distinct().collect()]
    return confusion_matrix(predictions, "zone", _PREDICTION_COLUMNS, zones)


def build_test_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Build both models' test set confusion matrices, including zones from either split."""
    return _build_confusion_matrix(predictions, _filter_test_rows(predictions))


def _evaluate(table: ModelTable) -> DataFrame:
    """Build the confusion matrices for the ``predict_zones`` models, scoring only the test rows."""
    split_df = split_and_scale_features(table)
    return _build_confusion_matrix(
        split_df, _train_and_predict(split_df, _filter_test_rows(split_df))
    )


def rename_confusion_columns(matrix: DataFrame) -> DataFrame:
    """Rename the generic confusion matrix columns to refer to zones and tracks."""
    return matrix.toDF("model", "actual_zone", "predicted_zone", "n_tracks")


def zone_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out tracks by actual and predicted zone for both models."""
    return rename_confusion_columns(_evaluate(ModelTable.load(spark, data_dir)))


def zone_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and accuracy on the held-out tracks for both models."""
    return classification_report(_evaluate(ModelTable.load(spark, data_dir)))


def _fit_final_model(table: ModelTable) -> tuple[Logistic, Column]:
    """Fit a logistic model on all usable rows and return it with its scaled feature column."""
    features = scaled_vector(fit_scales(table.usable, MODEL_FEATURES)).alias("features")
    training_set = TrainingSet.of(
        table.usable.select("row_id", "zone", features), "row_id", "zone"
    )
    return Logistic.fit(training_set), features


def zone_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-zone coefficients of the z-scored features, fitted on all modelling rows."""
    model, _ = _fit_final_model(ModelTable.load(spark, data_dir))
    return model.table(spark, MODEL_FEATURES).withColumnRenamed("label", "zone")


def zone_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by forest importance and add their mean absolute logistic coefficient."""
    table = ModelTable.load(spark, data_dir)
    forest, (logistic, _) = run_concurrently(
        spark,
        lambda: Forest.fit(
            _build_training_set(split_and_scale_features(table)), seed=SEED
        ),
        lambda: _fit_final_model(table),
    )
    weights = (
        logistic.table(spark, MODEL_FEATURES)
        .groupBy(col("term").alias("feature"))
        .agg(avg(F.abs("coefficient")).alias("logistic_weight"))
    )
    return ranked_features(spark, forest.importances(MODEL_FEATURES)).join(
        weights, "feature", "left"
    )


def predict_unknown_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the final logistic model to predict zones for tracks whose artist has no known zone."""
    tracks = read_tracks(spark, data_dir)
    artists = read_artist_regions(spark, data_dir)
    table = ModelTable.of(tracks, artists)
    model, features = _fit_final_model(table)
    complete_tracks = drop_incomplete(tracks, MODEL_FEATURES)
    tracks_with_zone = with_artist_zone(
        complete_tracks.select("row_id", "id_artist", *MODEL_FEATURES), artists
    )
    unlabelled_tracks = (
        cast_numeric_features(
            tracks_with_zone.filter(col("zone").isNull()), table.median_year
        )
        .filter(has_finite_features() & lit(len(model.classes) > 1))
        .select("row_id", "id_artist", features)
    )
    return model.predict(unlabelled_tracks, "predicted_zone").drop("features")

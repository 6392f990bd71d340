"""Test the zone models against an exact optimum and a reference random forest."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size, udf

from tests.support import brute, records
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.tables import TABLES, read_rows, write_catalogue, write_rows
from tests.support.vectors import collect_ordered_column, vector_table
from tunesift.catalogue import MODEL_FEATURES
from tunesift.jobs.zones import zone_prediction_job
from tunesift.jobs.zones_sql import MODEL_TABLE
from tunesift.operators import classifiers
from tunesift.operators.classifiers import Forest, TrainingSet
from tunesift.plans import zone_models
from tunesift.plans.zones_sql import ARTIST_ZONES
from tunesift.session import create_small_dataframe
from tunesift.sources.outputs import OutputFolder


def _load_model_data(data_dir):
    """Return sorted row ids, raw features, distinct zones and each row's zone index."""
    rows = [row for row in sorted(run_sql(MODEL_TABLE, data_dir)[1]) if row[-1]]
    rows = [row for row in rows if np.isfinite(row[1:-1]).all()]
    zones, labels = np.unique([row[-1] for row in rows], return_inverse=True)
    return (
        [row[0] for row in rows],
        np.array([row[1:-1] for row in rows]),
        zones,
        labels,
    )


def _standardize(features, by):
    return (features - by.mean(axis=0)) / np.where(
        np.ptp(by, axis=0), by.std(axis=0), 1
    )


def test_holds_out_20_percent_and_fits_scaler_on_train_only(spark, data_dir):
    ids, features, zones, labels = _load_model_data(data_dir)
    result = zone_models.split_and_scale_model_rows(spark, data_dir).cache()
    split = collect_ordered_column(result, "split")
    assert (split == "test").sum() == -(-len(ids) // 5)
    scaled = _standardize(features, by=features[split == "train"])
    assert_rows_equal(result, list(zip(ids, zones[labels], split, scaled.tolist())))


@pytest.mark.parametrize("copies", [1, 3])
def test_models_perform_as_well_as_reference_models(spark, large_dir, tmp_path, copies):
    tracks = [
        {**row, "row_id": i}
        for i, row in enumerate(read_rows(large_dir, "tracks") * copies)
    ]
    data_dir = write_catalogue(
        tmp_path, tracks=tracks, artists=read_rows(large_dir, "artists")
    )
    _, features, zones, labels = _load_model_data(data_dir)
    result = zone_prediction_job(spark, data_dir)
    is_train = collect_ordered_column(result, "split") == "train"
    scaled = _standardize(features, by=features[is_train])
    optimal = brute.softmax(
        scaled, brute.logistic(scaled[is_train], labels[is_train])
    ).argmax(axis=1)
    assert (
        collect_ordered_column(result, "logistic_zone") == zones[optimal]
    ).mean() >= 0.98
    trees = brute.forest(scaled[is_train], labels[is_train], 10)
    reference_preds = [
        sum(tree.shares(row) for tree in trees).argmax() for row in scaled[~is_train]
    ]
    accuracy = (collect_ordered_column(result, "forest_zone") == zones[labels])[
        ~is_train
    ].mean()
    assert accuracy >= (reference_preds == labels[~is_train]).mean() - 0.05


def test_feature_importances_match_reference_forest(spark, large_dir):
    _, features, _, labels = _load_model_data(large_dir)
    expected = dict(
        zip(MODEL_FEATURES, brute.importances(features, labels, n_trees=10))
    )
    rows = (
        zone_models.zone_forest_importances(spark, large_dir).orderBy("place").collect()
    )
    assert sum(abs(row.importance - expected[row.feature]) for row in rows) <= 0.2
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert rows == sorted(rows, key=lambda row: -row.importance)
    assert all(row.logistic_weight > 0 for row in rows)


def test_forest_stays_distributed_and_fits_training_data(spark, monkeypatch):
    monkeypatch.setattr(classifiers, "NODE_ROWS", 500)
    rng = np.random.default_rng(0)
    vectors = np.column_stack([rng.integers(0, 2, 2000), rng.normal(size=(2000, 3))])
    labels = np.where(vectors[:, 0] == 1, 3, rng.integers(0, 3, 2000))
    df = vector_table(spark, vectors, [labels]).selectExpr(
        "*", "string(labels[0]) AS zone"
    )
    forest = Forest.fit(TrainingSet.of(df, "row_id", "zone"), seed=1)
    top_nodes = forest.model.crown.nodes
    assert (
        20 * len(top_nodes["child"])
        < forest.model.subtrees.agg(F.sum(size("child"))).first()[0]
    )
    is_correct = collect_ordered_column(
        forest.predict(df, "guess"), "guess"
    ) == labels.astype(str)
    assert (
        top_nodes["pure"].any()
        and is_correct[labels == 3].all()
        and is_correct.mean() > 0.97
    )


def test_forest_predicts_after_observation_in_same_session(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    songs = [(i, "ab"[i % 2], [i % 2]) for i in range(40)]
    df = create_small_dataframe(
        spark, songs, "key long, target string, features array<double>"
    )
    df = df.repartition(2)
    predictions = Forest.fit(TrainingSet.of(df, "key", "target"), seed=1).predict(
        df, "guess"
    )
    assert_rows_equal(predictions.select("key", "guess"), [song[:2] for song in songs])


def test_reports_match_predictions_regardless_of_file_layout(spark, data_dir, tmp_path):
    tracks = read_rows(data_dir, "tracks")[::-1]
    for part in range(3):
        write_rows(
            tmp_path / f"tracks.parquet/{part}.parquet",
            TABLES["tracks"],
            tracks[part::3],
        )
    write_rows(
        tmp_path / "artists.parquet", TABLES["artists"], read_rows(data_dir, "artists")
    )
    rows = zone_prediction_job(spark, str(tmp_path), str(tmp_path / "output")).collect()
    test_rows = [row for row in rows if row.split == "test"]
    zones = {row.zone for row in rows}
    expected = []
    for model in ("logistic", "forest"):
        counts = Counter((row.zone, row[f"{model}_zone"]) for row in test_rows)
        expected += [
            (model, zone, pred, counts[zone, pred]) for zone in zones for pred in zones
        ]
    run = OutputFolder(spark, str(tmp_path / "output")).current()
    assert_rows_equal(run.read("confusion_matrix"), expected)
    assert_rows_equal(zone_models.zone_confusion_matrix(spark, data_dir), expected)
    assert_rows_equal(
        zone_models.zone_classification_report(spark, data_dir), run.read("scores")
    )


def test_final_model_converges_to_minimum_loss(spark, data_dir):
    _, features, zones, labels = _load_model_data(data_dir)
    scaled = _standardize(features, by=features)
    rows = zone_models.zone_logistic_coefficients(spark, data_dir).collect()
    actual = {(zone, term): coefficient for zone, term, coefficient in rows}
    terms = ("intercept", *MODEL_FEATURES)
    coefficients = np.array(
        [[actual.pop((zone, term)) for term in terms] for zone in zones]
    )
    min_loss = brute.logistic_loss(scaled, labels, brute.logistic(scaled, labels))
    assert not actual and coefficients[:, 0].sum() == pytest.approx(0, abs=1e-9)
    assert brute.logistic_loss(scaled, labels, coefficients) <= 1.001 * min_loss


def test_unknown_zone_probabilities_match_reference_model(spark, data_dir):
    _, features, zones, labels = _load_model_data(data_dir)
    coefficients = brute.logistic(_standardize(features, by=features), labels)
    median_year = np.median([row[3] for row in run_sql(MODEL_TABLE, data_dir)[1]])
    artists_with_zone = {
        artist for artist, _, zone in run_sql(ARTIST_ZONES, data_dir)[1] if zone
    }
    predictions = zone_models.predict_unknown_zones(spark, data_dir).collect()
    predictions_by_id = {row.row_id: row for row in predictions}
    assert predictions_by_id
    for track in read_rows(data_dir, "tracks"):
        if track["year"] is not None:
            year = records.parse_field(track["year"], "double")
            track["year"] = median_year if year is None else year
        values = np.array([[track[name] for name in MODEL_FEATURES]], dtype=float)
        if track["id_artist"] not in artists_with_zone and np.isfinite(values).all():
            probs = dict(
                zip(
                    zones,
                    brute.softmax(_standardize(values, by=features), coefficients)[0],
                )
            )
            row = predictions_by_id.pop(track["row_id"])
            assert probs[row.predicted_zone] >= max(probs.values()) - 0.04
            assert row.probability == pytest.approx(probs[row.predicted_zone], abs=0.02)
    assert not predictions_by_id


@pytest.mark.parametrize(
    "row", [(1, None, [1.0]), (1, "a", [None]), (1, "a", [float("nan")])]
)
def test_training_set_rejects_missing_values(spark, row):
    df = create_small_dataframe(
        spark, [row], "key long, target string, features array<double>"
    )
    with pytest.raises(ValueError, match="missing values"):
        TrainingSet.of(df, "key", "target")


def test_logistic_fit_computes_matrix_product_once_per_row(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original = classifiers.matrix_product
    counting_udf = udf(lambda vector: call_count.add(1) or vector, "array<double>")
    monkeypatch.setattr(
        classifiers, "matrix_product", lambda *args: counting_udf(original(*args))
    )
    songs = [(i, "ab"[i % 2], [i % 2 + i % 3, i % 5]) for i in range(40)]
    df = create_small_dataframe(
        spark, songs, "key long, target string, features array<double>"
    )
    classifiers.Logistic.fit(TrainingSet.of(df, "key", "target"))
    assert call_count.value == len(songs)


def test_classification_report_runs_forest_on_test_rows_only(
    spark, sample_dir, monkeypatch
):
    original_predict, row_counts = Forest.predict, []

    def predict_spy(forest, df, label):
        row_counts.append(df.count())
        return original_predict(forest, df, label)

    monkeypatch.setattr(Forest, "predict", predict_spy)
    report = zone_models.zone_classification_report(spark, sample_dir)
    test_size = -(-len(_load_model_data(sample_dir)[0]) // 5)
    assert (
        row_counts == [test_size]
        and report.agg(F.max("support")).first()[0] == test_size
    )

"""Tests for every code path of operators whose strategy depends on input size."""

import logging
import math
import re
import statistics as plain_statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, spark_partition_id, when

from tests.support.compare import assert_rows_equal
from tunesift.operators import joins, partitioning, sampling, statistics
from tunesift.operators.cleaning import drop_columns
from tunesift.operators.distributions import bin_edges, histogram
from tunesift.operators.encoding import fit_encodings, one_hot_encode_long
from tunesift.operators.evaluation import classification_report, confusion_matrix
from tunesift.operators.features import FeatureModel
from tunesift.operators.ranking import with_row_index, with_exclusive_prefix_sum
from tunesift.operators.scaling import fill_with_medians, fit_scales, standardize
from tunesift.session import create_small_dataframe
from tunesift.sources.schemas import SchemaError


@pytest.fixture
def nothing_is_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)


def _make_skewed_df(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(6000).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_broadcast, how):
    df = _make_skewed_df(spark)
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(df, lookup_df, ["key"], salt_by="id", how=how)
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, nothing_is_broadcast, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    joined_df = joins.lookup_join(
        _make_skewed_df(spark), spark.range(400).toDF("key"), ["key"], salt_by="id"
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1500
    )


def test_row_indexes_and_prefix_sums_continue_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(900).selectExpr("id", "int(id % 10 > 0) AS side")
    ids_by_side = {
        side: [n for n in range(899, -1, -1) if (n % 10 > 0) == side] for side in (0, 1)
    }
    assert_rows_equal(
        with_row_index(df, [desc("id")], "place", within=["side"]),
        [
            (n, side, index)
            for side, ids in ids_by_side.items()
            for index, n in enumerate(ids)
        ],
    )
    assert_rows_equal(
        with_exclusive_prefix_sum(df.select("id"), col("id"), ["id"], "before"),
        [(n, sum(range(n))) for n in range(900)],
    )


@pytest.mark.parametrize(
    ("accuracy", "max_values"), [(10_000, 20_000), (100, 20_000), (100, 3)]
)
def test_medians_are_exact(spark, monkeypatch, accuracy, max_values):
    monkeypatch.setattr(statistics, "SKETCH_ACCURACY", accuracy)
    monkeypatch.setattr(statistics, "MAX_BRACKET_VALUES", max_values)
    rng, n_rows = np.random.default_rng(0), 12_000
    columns = {
        "heavy_tail": rng.pareto(0.5, n_rows),
        "hot_middle": np.where(
            rng.random(n_rows) < 1 / 3, 0.25, rng.normal(size=n_rows)
        ),
        "two_halves": np.arange(n_rows) % 2 * 1e6,
        "odd_count": np.append(
            rng.normal(size=n_rows - 3), [math.nan, math.inf, -math.inf]
        ),
        "two_values": np.append([1.0, 4.0], np.full(n_rows - 2, math.nan)),
        "constant": np.full(n_rows, -0.1),
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_small_dataframe(spark, zip(*columns.values()), schema).repartition(5)
    summaries = statistics.summarise(df, list(columns), medians=True)
    for name, values in columns.items():
        finite_values = values[np.isfinite(values)]
        assert summaries[name].median == plain_statistics.median(finite_values)
        assert summaries[name].deviation == pytest.approx(finite_values.std())


def test_imputed_median_of_integer_values_rounds_half_to_even(spark):
    rows = [
        (2.0, 3.0, 2.0, None),
        (3.0, 4.0, 3.5, None),
        (None, math.nan, math.inf, None),
    ]
    df = create_small_dataframe(spark, rows, "a double, b double, c double, d double")
    assert_rows_equal(
        fill_with_medians(df, df.columns), [*rows[:2], (2.0, 4.0, 2.75, None)]
    )


@pytest.mark.parametrize("max_fetched", [1, 10_000])
@pytest.mark.parametrize("count", [0, 1, 15, 4001])
def test_train_test_split_is_exact_and_ignores_partitioning(
    spark, monkeypatch, count, max_fetched
):
    monkeypatch.setattr(sampling, "MAX_TICKETS_FETCHED", max_fetched)
    split_df = sampling.with_train_test_split(spark.range(count), "id", 0.2, seed=42)
    assert split_df.filter("split = 'test'").count() == -(-count // 5)
    assert_rows_equal(
        sampling.with_train_test_split(
            spark.range(count).repartition(3), "id", 0.2, seed=42
        ),
        split_df,
    )


def test_sampling_is_deterministic_and_uniform(spark):
    def sample_ids(df, seed):
        return {row.id for row in sampling.sample_rows(df, "id", 500, seed).collect()}

    sample = sample_ids(spark.range(10_000), 42)
    assert sample == sample_ids(spark.range(10_000).repartition(7), 42)
    assert len(sample) == 500 and len(sample & sample_ids(spark.range(10_000), 43)) < 60
    assert all(
        25 < size < 75 for size in np.bincount([row_id // 1000 for row_id in sample])
    )


@pytest.mark.parametrize(
    ("low", "high", "first_edges", "last_edge"),
    [
        (0.0, 30.0, [0, 1], 30),
        (0.0, 31.0, [0, 2], 32),
        (-4882.0, 959156.0, [-50_000, 0], 1_000_000),
        (0.3, 2.9, [0.3, 0.4], 2.9),
        (7.0, 7.0, [7, 8], 8),
    ],
)
def test_bin_edges_are_round_numbers(low, high, first_edges, last_edge):
    edges = bin_edges(low, high, 30)
    assert (edges[:2], edges[-1]) == (first_edges, last_edge)


def test_only_last_bin_includes_its_upper_edge(spark):
    df = create_small_dataframe(
        spark, [(0.0,), (0.3,), (3.0,), (math.inf,), (None,)], "value double"
    )
    assert_rows_equal(
        histogram(df, "value"), [(0.0, 0.1, 1), (0.3, 0.4, 1), (2.9, 3.0, 1)]
    )


def test_high_cardinality_column_is_dropped_with_warning(spark, caplog):
    df = spark.range(51).selectExpr(
        "id", "string(id) AS wide", "string(id % 50) AS narrow", "id > 0 AS flag"
    )
    with caplog.at_level(logging.WARNING):
        encodings = fit_encodings(df, ["wide", "narrow"], ["flag"])
    assert "dropping column wide" in caplog.text
    assert_rows_equal(
        one_hot_encode_long(df.filter("id = 10"), "id", encodings, weight=0.5),
        [(10, "narrow", "narrow_2", 0.5), (10, "flag", "flag", 1.0)],
    )


def test_feature_model_round_trips_through_json_and_encodes_unseen_rows(spark):
    schema = "row_id long, size double, kind string, flag boolean"
    train_df = create_small_dataframe(
        spark, [(0, 1.0, "a", True), (1, 5.0, "?b", False)], schema
    )
    model = FeatureModel.fit(train_df, ["size"], ["kind"], ["flag"])
    assert FeatureModel.from_json(model.to_json()) == model
    assert model.position_names == ["size", "kind_0", "kind_1", "flag"]
    unseen_df = create_small_dataframe(
        spark, [(2, None, "c", None), (3, 7.0, "a ", True)], schema
    )
    assert_rows_equal(model.vectors(unseen_df), [(2, [0, 0, 0, 0]), (3, [2, 1, 0, 1])])


def test_dropping_missing_column_raises_only_in_strict_mode(spark):
    assert drop_columns(spark.range(1), ["other"], strict=False).columns == ["id"]
    with pytest.raises(SchemaError, match="other"):
        drop_columns(spark.range(1), ["other"])


def test_classification_report_handles_classes_without_support_or_predictions(spark):
    predictions = [("a", "a"), ("a", "a"), ("a", "c"), ("b", "a")]
    df = create_small_dataframe(spark, predictions, "truth string, guess string")
    matrix = confusion_matrix(df, "truth", {"m": "guess"}, ["a", "b", "c", "d"])
    assert matrix.count() == 16
    assert_rows_equal(
        classification_report(matrix),
        [
            ("m", "a", 2 / 3, 2 / 3, 2 / 3, 3, 0.5),
            ("m", "b", 0.0, 0.0, 0.0, 1, 0.5),
            ("m", "c", 0.0, 0.0, 0.0, 0, 0.5),
            ("m", "d", 0.0, 0.0, 0.0, 0, 0.5),
            ("m", "macro avg", 2 / 9, 2 / 9, 2 / 9, 4, 0.5),
            ("m", "weighted avg", 0.5, 0.5, 0.5, 4, 0.5),
        ],
    )


@pytest.mark.parametrize("unit", [1e-250, 1.0, 1e200, 1.7e308])
def test_z_scores_are_scale_invariant(spark, unit):
    values = np.array([1.0, 1.0, 0.5, 1e-200, -1.0])
    df = create_small_dataframe(
        spark, enumerate(values * unit), "row_id long, x double"
    )
    expected = (values - values.mean()) / values.std()
    assert_rows_equal(standardize(df, fit_scales(df, ["x"])), list(enumerate(expected)))


def test_coalesced_partition_count_scales_with_input(spark):
    df = spark.range(3200, numPartitions=3200)
    assert partitioning.split_count(partitioning.coalesce_splits(df)) == 100


def test_salting_applies_to_any_number_of_hot_keys(spark, monkeypatch, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    df = spark.range(60_000).selectExpr("id", "id % 600 AS key")
    lookup_df = spark.range(600).toDF("key")
    joined_df = joins.lookup_join(df, lookup_df, ["key"], salt_by="id").withColumn(
        "task", spark_partition_id()
    )
    key_stats_df = joined_df.groupBy("key").agg(
        F.count("*"), count_distinct("task") > 1
    )
    assert_rows_equal(key_stats_df, [(key, 100, True) for key in range(600)])

"""Confusion matrices and classification metrics for multiple models at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    try_divide,
    when,
)

from tunesift.operators.cells import union_all
from tunesift.session import create_small_dataframe

_SCORES = ("precision", "recall", "f1")
_REPORT_COLUMNS = ["model", "label", *_SCORES, "support", "accuracy"]


def confusion_matrix(
    df: DataFrame,
    label_col: str,
    prediction_cols: Mapping[str, str],
    classes: Sequence[str],
) -> DataFrame:
    """Return ``n_rows`` per ``model``, ``actual`` and ``predicted`` class, including zero counts.

    ``prediction_cols`` maps each model name to its prediction column.
    """
    predictions_df = df.select(
        col(label_col).alias("actual"),
        *[col(column).alias(model) for model, column in prediction_cols.items()],
    )
    long_df = predictions_df.unpivot(
        "actual", list(prediction_cols), "model", "predicted"
    ).dropna()
    zero_counts_df = create_small_dataframe(
        df.sparkSession,
        product(prediction_cols, classes, classes, [0]),
        "model string, actual string, predicted string, n_rows long",
    )
    return (
        zero_counts_df.unionByName(long_df.withColumn("n_rows", lit(1)))
        .groupBy("model", "actual", "predicted")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def classification_report(confusion_df: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per ``model`` and ``label``, plus model accuracy.

    'macro avg' and 'weighted avg' cover the classes that appear at least once as an actual or
    predicted label. Metrics with a zero denominator are reported as 0.
    """
    label, n_rows = col("label"), col("n_rows")
    n_correct = col("correct")
    support = col("support")
    n_predicted = col("claimed")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, n_rows).otherwise(0))

    model_window = Window.partitionBy("model")
    accuracy = _divide_or_zero(
        F.sum(n_correct).over(model_window), F.sum(support).over(model_window)
    )
    per_class_df = (
        confusion_df.withColumn(
            "label", explode(array_distinct(array("actual", "predicted")))
        )
        .groupBy("model", "label")
        .agg(
            count_where(col("actual") == col("predicted")).alias("correct"),
            count_where(col("actual") == label).alias("support"),
            count_where(col("predicted") == label).alias("claimed"),
        )
        .withColumns(
            {
                "precision": _divide_or_zero(n_correct, n_predicted),
                "recall": _divide_or_zero(n_correct, support),
                "f1": _divide_or_zero(2 * n_correct, n_predicted + support),
                "accuracy": accuracy,
            }
        )
    )

    def average_scores(name: str, weight: Column) -> DataFrame:
        return per_class_df.groupBy("model", "accuracy").agg(
            lit(name).alias("label"),
            *[
                _divide_or_zero(F.sum(weight * col(score)), F.sum(weight)).alias(score)
                for score in _SCORES
            ],
            F.sum(support).alias("support"),
        )

    is_observed = (support + n_predicted > 0).cast("int")
    report_dfs = (
        per_class_df,
        average_scores("macro avg", is_observed),
        average_scores("weighted avg", support),
    )
    return union_all(df.select(_REPORT_COLUMNS) for df in report_dfs)

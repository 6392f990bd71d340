"""Classifiers that predict a string label from a ``features`` array."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    col,
    count_if,
    exists,
    exp,
    lit,
    xxhash64,
)

from tunesift.functions.codes import index_of, value_at
from tunesift.functions.vectors import matrix_product
from tunesift.operators.clustering.forest import NODE_ROWS, Trees
from tunesift.operators.clustering.pca import Components
from tunesift.operators.partitioning import repartition_if_small
from tunesift.session import create_small_dataframe
from tunesift.storage import materialize

MAX_CLASSES = 100
ROWS_PER_PARTITION = 250_000

_MIN_PARTITIONS = 4
_VARIANCE_EPSILON = 1e-12


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed ``features``, with ``label`` as an index into the sorted classes.

    ``row_id`` is a hash of the source table's ``key`` column.
    """

    frame: DataFrame
    classes: tuple[str, ...]
    n_rows: int
    key: str

    @classmethod
    def of(cls, df: DataFrame, key: str, target: str) -> TrainingSet:
        """Check ``rows`` for missing values and lay them out by their unique ``key``.

        Spark ML seeds its sampling per partition, so a fixed layout is what makes a fit
        independent of how the input was stored.
        """
        is_invalid = exists(
            "features", lambda value: value.isNull() | ~(F.abs(value) < math.inf)
        )
        class_counts = (
            df.groupBy(target)
            .agg(F.count("*"), count_if(is_invalid))
            .take(MAX_CLASSES + 1)
        )
        if len(class_counts) > MAX_CLASSES:
            raise ValueError(f"{target} has more than {MAX_CLASSES} classes")
        if any(label is None or n_invalid for label, _, n_invalid in class_counts):
            raise ValueError(
                f"the training rows have missing values in features or {target}"
            )
        classes = sorted(label for label, _, _ in class_counts)
        n_rows = sum(count for _, count, _ in class_counts)
        label = index_of(classes, col(target)).cast("double").alias("label")
        partitioned_df = (
            df.repartition(
                max(math.ceil(n_rows / ROWS_PER_PARTITION), _MIN_PARTITIONS), key
            )
            .sortWithinPartitions(key)
            .select(xxhash64(key).alias("row_id"), "features", label)
        )
        return cls(materialize(partitioned_df), tuple(classes), n_rows, key)


def _to_ml_input(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    return df.withColumn("features", array_to_vector("features")).withMetadata(
        "label", label_metadata
    )


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression, stored as one ``[intercept, *weights]`` row per class."""

    classes: tuple[str, ...]
    coefficients: np.ndarray

    @classmethod
    def fit(cls, training: TrainingSet) -> Logistic:
        """Minimize total log loss plus half the sum of squared weights; intercepts sum to 0.

        The features are first rotated onto their principal axes. This changes neither the loss nor
        the penalty, but the optimizer needs far fewer iterations on decorrelated features.
        """
        if len(training.classes) < 2:
            return cls(training.classes, np.zeros((len(training.classes), 1)))
        components = Components.fit(training.frame, count=None)
        axes = components.loadings * (components.shares > _VARIANCE_EPSILON)[:, None]
        features = matrix_product(axes, col("features")).alias("features")
        # Spark ML reads its input twice: once to compute statistics and once to build blocks.
        rotated_df = materialize(training.frame.select(features, "label"))
        # Spark averages the loss over the rows, so divide the penalty by the row count too.
        model = LogisticRegression(
            family="multinomial",
            regParam=1 / training.n_rows,
            standardization=False,
            maxIter=500,
        ).fit(_to_ml_input(rotated_df, training.classes))
        intercepts = model.interceptVector.toArray()
        weights = model.coefficientMatrix.toArray()
        coefficients = np.column_stack([intercepts - intercepts.mean(), weights @ axes])
        return cls(training.classes, coefficients)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the most likely class as ``output_col``, along with its ``probability``."""
        scores = col("_scores")
        max_score = array_max("_scores")
        sum_exp = aggregate(
            scores, lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        best_index = coalesce(array_position(scores, max_score) - 1, lit(0))
        features_with_bias = array_prepend("features", 1.0)
        return (
            df.withColumn(
                "_scores", matrix_product(self.coefficients, features_with_bias)
            )
            .withColumns(
                {
                    output_col: value_at(self.classes, best_index),
                    "probability": 1 / sum_exp,
                }
            )
            .drop("_scores")
        )

    def table(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Return a ``coefficient`` per ``label`` and ``term``; empty with fewer than two classes."""
        rows = [
            (label, term, coefficient)
            for label, class_coefficients in zip(self.classes, self.coefficients)
            for term, coefficient in zip(("intercept", *names), class_coefficients)
            if len(self.classes) > 1
        ]
        return create_small_dataframe(
            spark, rows, "label string, term string, coefficient double"
        )


@dataclass(frozen=True)
class Forest:
    """A random forest and its class names. ``model`` is None with fewer than two classes."""

    classes: tuple[str, ...]
    key: str
    model: Trees | None

    @classmethod
    def fit(cls, training: TrainingSet, *, seed: int, n_trees: int = 10) -> Forest:
        """Train fully grown trees on all rows, without collecting the trees to the driver."""
        if len(training.classes) < 2:
            return cls(training.classes, training.key, None)
        training_df = repartition_if_small(
            training.frame.withColumn("label", col("label").cast("int")), "row_id"
        )
        model = Trees.grow(
            training_df,
            training.n_rows,
            n_trees=n_trees,
            seed=seed,
            node_rows=NODE_ROWS,
            to_predict=True,
        )
        return cls(training.classes, training.key, model)

    def importances(self, names: Sequence[str]) -> dict[str, float]:
        """Return each feature's normalized Gini importance; empty without training rows."""
        if self.model is None:
            return dict.fromkeys(names if self.classes else (), 0.0)
        return dict(zip(names, self.model.importances()))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted class as ``output_col``. ``key`` must be unique in ``df``."""
        if self.model is None:
            return df.withColumn(output_col, value_at(self.classes, lit(0)))
        predictions_df = materialize(
            self.model.predict(df, self.key).toDF(self.key, "_index")
        )
        predicted_class = value_at(self.classes, coalesce("_index", lit(0)).cast("int"))
        joined_df = df.join(predictions_df.hint("merge"), self.key, "left")
        return joined_df.select(*df.columns, predicted_class.alias(output_col))

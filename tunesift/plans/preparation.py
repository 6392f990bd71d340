"""Track preprocessing for clustering: cleaning, imputation, scaling, encoding and sampling."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tunesift.catalogue import (
    CATEGORICAL_FEATURES,
    BOOLEAN_FEATURES,
    NUMERIC_FEATURES,
    SEED,
    UNUSED_IN_CLUSTERING,
)
from tunesift.operators.cleaning import clear_placeholders, drop_columns
from tunesift.operators.clustering.points import Points
from tunesift.operators.encoding import (
    fit_encodings,
    one_hot_encode_long,
    with_ordinal_codes,
)
from tunesift.operators.features import FeatureModel
from tunesift.operators.joins import lookup_join
from tunesift.operators.ranking import first_rows
from tunesift.operators.sampling import sample_rows
from tunesift.operators.scaling import fill_with_medians, fit_scales, standardize
from tunesift.session import create_small_dataframe
from tunesift.sources.schemas import require_columns
from tunesift.sources.tables import read_tracks

SAMPLE_SIZE = 500


@dataclass(frozen=True)
class PreparedTracks:
    """A tracks DataFrame and the feature model fitted on all of its rows."""

    tracks: DataFrame
    model: FeatureModel

    @classmethod
    def of(cls, tracks: DataFrame, *, clean: bool = True) -> PreparedTracks:
        """Fit the feature model. Raises ``SchemaError`` on missing features or unknown columns."""
        features = drop_columns(tracks, ["row_id", *UNUSED_IN_CLUSTERING])
        require_columns(
            features.columns,
            [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, *BOOLEAN_FEATURES],
            exact=True,
        )
        return cls(
            tracks,
            FeatureModel.fit(
                features,
                NUMERIC_FEATURES,
                CATEGORICAL_FEATURES,
                BOOLEAN_FEATURES,
                clean=clean,
            ),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, *, clean: bool = True
    ) -> PreparedTracks:
        """Read and prepare the tracks in ``data_dir``."""
        return cls.of(read_tracks(spark, data_dir, exact=True), clean=clean)

    @cached_property
    def vectors(self) -> DataFrame:
        """The ``row_id`` and ``features`` vector of each track."""
        return self.model.vectors(self.tracks)

    @cached_property
    def points(self) -> Points:
        """The deduplicated feature vectors, weighted by track count."""
        return Points.from_rows(self.vectors)

    def per_track(self, point_results: DataFrame) -> DataFrame:
        """Expand a materialized table from one row per ``point_id`` to one row per ``row_id``."""
        row_to_point = self.points.row_owners(self.vectors)
        return lookup_join(
            row_to_point, point_results, ["point_id"], salt_by="row_id"
        ).drop("point_id")


def clean_placeholder_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out language, year and popularity values that start with '?' or end in whitespace."""
    columns = ["language", "year", "popularity"]
    return clear_placeholders(
        read_tracks(spark, data_dir).select("row_id", *columns), columns
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each numeric feature with the column's exact median."""
    return fill_with_medians(
        read_tracks(spark, data_dir).select("row_id", *NUMERIC_FEATURES),
        NUMERIC_FEATURES,
    )


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures on a common scale with mean 0 and deviation 1; missing values stay missing."""
    features = read_tracks(spark, data_dir).select("row_id", *NUMERIC_FEATURES)
    return standardize(features, fit_scales(features, NUMERIC_FEATURES))


def encode_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode language, explicit flag and album in sorted category order."""
    columns = ["language", "explicit", "album"]
    tracks = read_tracks(spark, data_dir).select("row_id", *columns)
    return with_ordinal_codes(tracks, columns, "row_id").drop(*columns)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each track's language, explicit flag and album in long format."""
    tracks = read_tracks(spark, data_dir)
    return one_hot_encode_long(
        tracks,
        "row_id",
        fit_encodings(tracks, [*CATEGORICAL_FEATURES, "album"], BOOLEAN_FEATURES),
    )


def track_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each track's feature vector for clustering.

    The column metadata lists the feature names in vector order under 'names'.
    """
    prepared = PreparedTracks.load(spark, data_dir)
    return prepared.vectors.withMetadata(
        "features", {"names": prepared.model.position_names}
    )


def describe_feature_positions(spark: SparkSession, model: FeatureModel) -> DataFrame:
    """Return one row of feature metadata per vector position.

    Each row has the feature name, its source column, and either its category level or its
    imputation and scaling parameters.
    """
    metadata = [
        (scale.column, None, scale.fill, scale.mean, scale.deviation)
        for scale in model.scales
    ]
    for encoding in model.encodings:
        levels = encoding.levels if encoding.expanded else [None]
        metadata += [(encoding.column, level, None, None, None) for level in levels]
    return create_small_dataframe(
        spark,
        [
            (index, name, *metadata[index])
            for index, name in enumerate(model.position_names)
        ],
        "position int, feature string, column_name string, level string, "
        "fill_value double, mean_value double, deviation double",
    )


def feature_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each feature vector position, for interpreting centroids and loadings."""
    return describe_feature_positions(spark, PreparedTracks.load(spark, data_dir).model)


def sample_tracks(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return a reproducible random sample of exactly 500 tracks, in source order."""
    tracks = read_tracks(spark, data_dir).select("row_id", "id", "name_artist", "title")
    return first_rows(
        sample_rows(tracks, "row_id", SAMPLE_SIZE, seed), ["row_id"], SAMPLE_SIZE
    )

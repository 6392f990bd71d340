"""Map artists to macro-zones and build the modelling table for zone classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, first, lit, when

from tunesift.catalogue import MODEL_FEATURES, ZONE_REGIONS
from tunesift.functions.casts import parse_number
from tunesift.functions.codes import lookup_group
from tunesift.operators.cleaning import drop_incomplete, is_complete
from tunesift.operators.evaluation import classification_report
from tunesift.operators.joins import lookup_join
from tunesift.operators.statistics import summarise
from tunesift.session import create_small_dataframe
from tunesift.sources.tables import read_artist_regions, read_track_groups, read_tracks
from tunesift.storage import materialize

# Tracks with a missing value in any of these columns are excluded from modelling.
REQUIRED_COLUMNS = ("id_artist", "name_artist", *MODEL_FEATURES)


def _zone() -> Column:
    return lookup_group(col("region"), ZONE_REGIONS).alias("zone")


def artist_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro-zone of each artist with a region, or null if the region is unmapped."""
    return drop_incomplete(read_artist_regions(spark, data_dir)).select("*", _zone())


def with_artist_zone(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Add the artist's ``zone`` and ``has_region``; both are null if no artist matches."""
    has_region = col("region").isNotNull().alias("has_region")
    zone_lookup = artists.select(
        col("id_author").alias("id_artist"), has_region, _zone()
    )
    return lookup_join(tracks, zone_lookup, ["id_artist"], salt_by="row_id")


def cast_numeric_features(
    tracks: DataFrame, default_year: float | None = None
) -> DataFrame:
    """Cast ``explicit`` to 1 or 0 and ``year`` to a number, falling back to ``default_year``."""
    year = coalesce(parse_number(col("year")), lit(default_year))
    return tracks.withColumns({"year": year, "explicit": col("explicit").cast("int")})


def has_finite_features() -> Column:
    """Check that all model features are finite in a row from ``cast_numeric_features``."""
    return expr(
        " AND ".join(f"abs(double({name})) < double('inf')" for name in MODEL_FEATURES)
    )


@dataclass(frozen=True)
class ModelTable:
    """The ``row_id``, features and ``zone`` of complete tracks whose artist has a region."""

    rows: DataFrame
    median_year: float | None

    @classmethod
    def of(cls, tracks: DataFrame, artists: DataFrame) -> ModelTable:
        """Build the table, imputing non-numeric years with the exact median year."""
        complete_tracks = drop_incomplete(tracks, REQUIRED_COLUMNS)
        tracks_with_zone = with_artist_zone(
            complete_tracks.select("row_id", *REQUIRED_COLUMNS), artists
        )
        eligible_tracks = cast_numeric_features(tracks_with_zone.filter("has_region"))
        model_df = materialize(
            eligible_tracks.select("row_id", *MODEL_FEATURES, "zone")
        )
        median_year = summarise(model_df, ["year"], medians=True)["year"].median
        return cls(
            model_df.withColumn("year", coalesce("year", lit(median_year))), median_year
        )

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> ModelTable:
        """Build the table from the tracks and artists in ``data_dir``."""
        return cls.of(
            read_tracks(spark, data_dir), read_artist_regions(spark, data_dir)
        )

    @property
    def usable(self) -> DataFrame:
        """The rows eligible for training: those with a zone and finite features."""
        return self.rows.filter(col("zone").isNotNull() & has_finite_features())


def count_attrition(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Count tracks and distinct artists by ``outcome``: the first exclusion reason, or 'usable'."""
    outcome_conditions = {
        "incomplete": ~col("complete"),
        "unlisted_artist": col("has_region").isNull(),
        "no_region": ~col("has_region"),
        "unmapped_region": col("zone").isNull(),
        "usable": lit(True),
    }
    outcome = coalesce(
        *[when(condition, name) for name, condition in outcome_conditions.items()]
    )
    artist_counts = tracks.groupBy(
        "id_artist", is_complete(tracks, REQUIRED_COLUMNS).alias("complete")
    ).agg(count("*").alias("n_tracks"), F.min("row_id").alias("row_id"))
    outcome_counts = (
        with_artist_zone(artist_counts, artists)
        .groupBy(outcome.alias("outcome"))
        .agg(F.sum("n_tracks").alias("n_tracks"), count("id_artist").alias("n_artists"))
    )
    outcomes = create_small_dataframe(
        tracks.sparkSession, [(name,) for name in outcome_conditions], "outcome string"
    )
    return outcomes.join(outcome_counts, "outcome", "left").fillna(0)


def model_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks dropped at each step of building the modelling table."""
    return count_attrition(
        read_tracks(spark, data_dir), read_artist_regions(spark, data_dir)
    )


def cluster_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate cluster assignments as a classifier that predicts each cluster's majority zone."""
    tracks = read_tracks(spark, data_dir).select("row_id", "id_artist")
    clustered_tracks = tracks.join(read_track_groups(spark, data_dir), "row_id")
    frequency_window = Window.partitionBy("cluster_no").orderBy(desc("count"), "actual")
    matrix = (
        with_artist_zone(clustered_tracks, read_artist_regions(spark, data_dir))
        .dropna(subset="zone")
        .groupBy("cluster_no", col("zone").alias("actual"))
        .count()
        .withColumn("predicted", first("actual").over(frequency_window))
        .groupBy(lit("majority").alias("model"), "actual", "predicted")
        .agg(F.sum("count").alias("n_rows"))
    )
    return classification_report(matrix).drop("model")

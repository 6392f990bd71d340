"""Exploratory catalogue queries: column profiles, previews and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc_nulls_last, lit, substring

from tunesift.catalogue import (
    ARTIST_DATE_COLUMNS,
    ITALIAN,
    NUMERIC_FEATURES,
    MISDETECTED_ITALIAN,
    VALID_RANGES,
)
from tunesift.functions.casts import parse_whole, present
from tunesift.functions.codes import recode
from tunesift.operators.cells import union_all
from tunesift.operators.distributions import (
    histogram,
    rank_by_frequency,
    top_values,
    value_counts,
)
from tunesift.operators.profiling import date_summary, estimate_distinct, profile
from tunesift.operators.ranking import first_rows
from tunesift.operators.reporting import observe_metrics
from tunesift.operators.statistics import estimate_medians
from tunesift.sources import schemas
from tunesift.sources.tables import read_artists, read_tracks
from tunesift.storage import stage


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and the row, missing and distinct counts of each track and artist column."""
    profiles = {
        "tracks": profile(read_tracks(spark, data_dir), schemas.TRACK_SOURCE),
        "artists": profile(read_artists(spark, data_dir), schemas.ARTISTS),
    }
    return union_all(
        stats.select(lit(name).alias("table_name"), "*")
        for name, stats in profiles.items()
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a low-cost approximate distinct count for each source column."""
    return estimate_distinct(read_tracks(spark, data_dir), schemas.TRACK_SOURCE)


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric feature in a single scan."""
    return estimate_medians(read_tracks(spark, data_dir), NUMERIC_FEATURES)


def artist_date_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing or unparseable artist dates and find the earliest and latest valid ones."""
    return date_summary(read_artists(spark, data_dir), ARTIST_DATE_COLUMNS)


def tracks_preview(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` tracks in source order."""
    tracks = read_tracks(spark, data_dir).select(
        "row_id", "id", "name_artist", "title", "year"
    )
    return first_rows(tracks, ["row_id"], limit)


def top_tracks_by_pageviews(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most viewed tracks, which are the outliers of the page view distribution."""
    views = present(col("stats_pageviews"), "double").alias("stats_pageviews")
    tracks = read_tracks(spark, data_dir).select(
        "row_id", "title", "name_artist", views
    )
    return first_rows(tracks, [desc_nulls_last("stats_pageviews"), "row_id"], limit)


def count_languages(tracks: DataFrame, report: Observation | None = None) -> DataFrame:
    """Rank languages by track count before ('stored') and after ('repaired') recoding."""
    language = col("language")
    n_tracks = col("n_tracks")
    recoded_count = count_if(language.isin(*MISDETECTED_ITALIAN))
    languages = observe_metrics(
        tracks.select(language), report, recoded_tracks=recoded_count
    )
    raw_counts = stage(value_counts(languages, ["language"], "n_tracks"))
    total = raw_counts.agg(F.sum(n_tracks)).first()[0]
    stages = {
        "stored": language,
        "repaired": recode(language, MISDETECTED_ITALIAN, ITALIAN),
    }
    counts = (
        raw_counts.withColumns(stages)
        .unpivot("n_tracks", list(stages), "stage", "language")
        .groupBy("stage", "language")
        .agg(F.sum(n_tracks).alias("n_tracks"))
    )
    return rank_by_frequency(counts, "language", "n_tracks", within=["stage"]).select(
        "stage",
        "place",
        "language",
        "n_tracks",
        (n_tracks / (total or 1)).alias("share"),
    )


def language_counts(
    spark: SparkSession, data_dir: str, *, report: Observation | None = None
) -> DataFrame:
    """Count tracks per language before and after recoding misdetected languages as Italian.

    Records the ``recoded_tracks`` count in ``report``.
    """
    return count_languages(read_tracks(spark, data_dir), report)


def largest_albums(tracks: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent album names, with display names truncated to 50 characters."""
    return top_values(tracks, "album", limit, "n_tracks").select(
        "place", "album", substring("album", 1, 50).alias("short_name"), "n_tracks"
    )


def top_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 album names by track count.

    Standalone tracks tend to be incorrectly assigned to these albums.
    """
    return largest_albums(read_tracks(spark, data_dir))


def bin_pageviews(tracks: DataFrame) -> DataFrame:
    """Count tracks per page view bin, using up to about 30 bins."""
    return histogram(tracks, "stats_pageviews", name="n_tracks")


def pageviews_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a page view histogram with rounded bin edges derived from the data."""
    return bin_pageviews(read_tracks(spark, data_dir))


def count_years(tracks: DataFrame) -> DataFrame:
    """Count tracks per parseable year, aggregating first to parse each distinct string once."""
    return (
        value_counts(tracks, ["year"], "n_tracks")
        .groupBy(parse_whole(col("year")).alias("year"))
        .agg(F.sum("n_tracks").alias("n_tracks"))
        .dropna(subset="year")
        .withColumn("in_range", col("year").between(*VALID_RANGES["year"]))
    )


def tracks_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per release year and flag whether each year is in the valid range."""
    return count_years(read_tracks(spark, data_dir))

"""Validate title and artist columns against the full title, and count artist credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count,
    count_if,
    equal_null,
    explode,
    greatest,
)

from tunesift.functions import titles
from tunesift.functions.lists import sorted_items
from tunesift.functions.text import normalize_punctuation
from tunesift.operators.joins import lookup_join
from tunesift.operators.reporting import observe_metrics
from tunesift.operators.validation import is_mismatch, find_mismatches
from tunesift.sources.tables import read_artists, read_tracks
from tunesift.storage import materialize


def _normalized_title() -> Column:
    return normalize_punctuation(col("full_title"))


def parse_full_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize punctuation and split full titles into title, lead artists and featured artists."""
    normalized_title = col("plain_title")
    return (
        read_tracks(spark, data_dir)
        .select("row_id", _normalized_title().alias("plain_title"))
        .withColumns(
            {
                "parsed_title": titles.title_part(normalized_title),
                "parsed_artist": titles.artist_part(normalized_title),
                "parsed_featured": titles.featured_part(normalized_title),
            }
        )
    )


def title_checks() -> dict[str, tuple[Column, Column]]:
    """Return the (actual, expected) column pair for each check, keyed by check name."""
    return {
        "artist": (titles.artist_part(_normalized_title()), col("name_artist")),
        "title": (
            titles.title_part(_normalized_title()),
            normalize_punctuation(col("title")),
        ),
        "primary": (col("primary_artist"), col("name_artist")),
    }


def has_title_mismatch() -> Column:
    """Return whether a track fails any of the ``title_checks``."""
    return greatest(*[is_mismatch(*pair) for pair in title_checks().values()])


def title_artist_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose title or artist columns do not match the full title or each other."""
    return find_mismatches(read_tracks(spark, data_dir), "row_id", title_checks())


def compare_featured_artists(tracks: DataFrame) -> DataFrame:
    """Compare each track's featured artists with those in its full title.

    Returns the sorted lists as ``from_title`` and ``from_column``, with a ``passes`` flag.
    """
    from_title = sorted_items(
        titles.ampersands_to_commas(titles.featured_part(_normalized_title()))
    )
    from_column = sorted_items(normalize_punctuation(col("featured_artists")))
    return tracks.select(
        "row_id", from_title.alias("from_title"), from_column.alias("from_column")
    ).withColumn("passes", equal_null("from_title", "from_column"))


def featured_artist_mismatches(
    spark: SparkSession, data_dir: str, *, report: Observation | None = None
) -> DataFrame:
    """Find tracks whose featured artists differ from those in the full title, ignoring order.

    Records the ``guests_in_title`` and ``guests_in_column`` track counts in ``report``.
    """
    comparison = observe_metrics(
        compare_featured_artists(read_tracks(spark, data_dir)),
        report,
        guests_in_title=count("from_title"),
        guests_in_column=count("from_column"),
    )
    return comparison.filter(~col("passes")).drop("passes")


def multi_artist_names(
    spark: SparkSession, data_dir: str, *, report: Observation | None = None
) -> DataFrame:
    """Flag whether each track's primary artist appears to contain multiple names.

    Records the ``single_artist_tracks`` count in ``report``.
    """
    has_separator = titles.has_multiple_artists(col("primary_artist"))
    tracks = read_tracks(spark, data_dir)
    flagged = tracks.select(
        "row_id", "primary_artist", has_separator.alias("has_separator")
    )
    return observe_metrics(
        flagged, report, single_artist_tracks=count_if(~col("has_separator"))
    )


def lead_artist_keys() -> Column:
    """Return the normalized name keys of the lead artists in a track's full title."""
    return titles.credited_names(titles.artist_part(_normalized_title()))


def artist_credit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's tracks as lead, co-lead (named only in the full title) and featured.

    Mentions are aggregated by name before the join, then those on the artist's own tracks are
    subtracted. This avoids a many-to-many join with tracks when many artists share a name.
    """
    tracks = read_tracks(spark, data_dir)
    track_credits = tracks.select(
        col("id_artist").alias("id_author"),
        lead_artist_keys().alias("leads"),
        titles.credited_names(col("featured_artists")).alias("guests"),
    )
    is_lead = array_contains("leads", col("name"))
    mentions = materialize(
        track_credits.withColumn("name", explode(array_union("leads", "guests")))
        .groupBy("id_author", "name")
        .agg(
            count_if(is_lead).alias("own_leads"), count_if(~is_lead).alias("own_guests")
        )
    )
    mentions_by_name = mentions.groupBy("name").agg(
        F.sum("own_leads").alias("all_leads"), F.sum("own_guests").alias("all_guests")
    )
    lead_counts = track_credits.groupBy("id_author").agg(
        count("*").alias("lead_tracks")
    )
    artists = read_artists(spark, data_dir).select(
        "id_author", titles.name_key(col("name")).alias("name")
    )
    return (
        lookup_join(artists, mentions_by_name, ["name"], salt_by="id_author")
        .join(mentions, ["id_author", "name"], "left")
        .join(lead_counts, "id_author", "left")
        .fillna(0)
        .select(
            "id_author",
            "lead_tracks",
            (col("all_leads") - col("own_leads")).alias("co_lead_tracks"),
            (col("all_guests") - col("own_guests")).alias("guest_tracks"),
        )
    )

"""Data quality checks for types, ranges and stored counts, with a per-artist scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    try_subtract,
    when,
    year,
)

from tunesift import catalogue
from tunesift.functions.casts import parse_date, parse_whole, whole
from tunesift.functions.text import (
    count_filled_lines,
    count_lines,
    count_tokens,
    count_words,
    normalize_punctuation,
    strip,
)
from tunesift.operators import validation
from tunesift.operators.cleaning import drop_incomplete
from tunesift.operators.duplicates import repeated_keys
from tunesift.operators.joins import lookup_join
from tunesift.operators.partitioning import repartition_if_small
from tunesift.operators.reporting import observe_metrics
from tunesift.plans.credits import has_title_mismatch
from tunesift.sources.tables import read_artists, read_tracks

# Maps each recomputed count to the stored column it is validated against.
RECOUNTED_COLUMNS = {"lines": "n_sentences", "words": "n_tokens", "tokens": "n_tokens"}


def find_mistyped(tracks: DataFrame) -> DataFrame:
    """Find values in the audited columns that are missing or not of the expected type."""
    return validation.find_type_violations(
        tracks,
        "row_id",
        text=catalogue.AUDITED_TEXT_COLUMNS,
        numbers=catalogue.AUDITED_FLOAT_COLUMNS,
        whole_numbers=catalogue.AUDITED_INTEGER_COLUMNS,
    )


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find type violations (missing, non-numeric or non-integer) in the 20 audited columns."""
    return find_mistyped(read_tracks(spark, data_dir))


def find_out_of_range(tracks: DataFrame) -> DataFrame:
    """Return out-of-range values with the track's ID, title and artist."""
    track_columns = ["id", "title", "name_artist"]
    violations = validation.find_range_violations(
        tracks, catalogue.VALID_RANGES, ["row_id", *track_columns]
    )
    return violations.select("row_id", "column_name", "bad_value", *track_columns)


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative page views, years outside 1973 to 2025 and months outside 1 to 12."""
    return find_out_of_range(read_tracks(spark, data_dir))


def non_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks for each non-numeric string in the year and popularity columns."""
    tracks = read_tracks(spark, data_dir)
    return validation.non_numeric_texts(tracks, ["year", "popularity"], "n_tracks")


def check_tokens_per_sentence(tracks: DataFrame) -> DataFrame:
    """Check each track's stored ratio against ``n_tokens / n_sentences`` and set ``passes``."""
    return validation.check_ratio(
        tracks, "row_id", "tokens_per_sent", "n_tokens", "n_sentences"
    )


def tokens_per_sentence_check(
    spark: SparkSession, data_dir: str, *, report: Observation | None = None
) -> DataFrame:
    """Find tracks whose tokens-per-sentence ratio does not match their token and sentence counts.

    Records the ``passing`` and ``failing`` track counts in ``report``.
    """
    checked = check_tokens_per_sentence(read_tracks(spark, data_dir))
    passes = col("passes")
    checked = observe_metrics(
        checked, report, passing=count_if(passes), failing=count_if(~passes)
    )
    return checked.filter(~passes).drop("passes")


def _with_lyrics_counts(tracks: DataFrame, *keep_columns: str) -> DataFrame:
    """Select ``row_id``, ``keep_columns`` and five lyrics counts; Spark prunes unused counts."""
    lyrics = col("lyrics")
    line_counts = {
        "filled_lines": count_filled_lines(lyrics),
        "total_lines": count_lines(lyrics),
    }
    return (
        repartition_if_small(tracks.select("row_id", "lyrics", *keep_columns), "row_id")
        .withColumns(line_counts)
        .select(
            "row_id",
            *keep_columns,
            "filled_lines",
            (col("total_lines") - col("filled_lines")).alias("empty_lines"),
            "total_lines",
            count_words(lyrics).alias("word_count"),
            count_tokens(lyrics).alias("token_count"),
        )
    )


def lyrics_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each track's line, word and token counts from its full lyrics."""
    return _with_lyrics_counts(read_tracks(spark, data_dir))


def recount_lyrics(tracks: DataFrame) -> DataFrame:
    """Return each track's title, stored and recomputed counts, and a ``has_lyrics`` flag."""
    flagged = tracks.withColumn("has_lyrics", col("lyrics").isNotNull())
    counts = _with_lyrics_counts(
        flagged, "title", "has_lyrics", "n_sentences", "n_tokens"
    )
    return counts.withColumnsRenamed(
        {"filled_lines": "lines", "word_count": "words", "token_count": "tokens"}
    )


def find_count_mismatches(counts: DataFrame) -> DataFrame:
    """Return recomputed counts that differ from a stored integer count, with diagnostic columns."""
    line_columns = "empty_lines", "total_lines"
    difference = try_subtract("recounted", "stored_count").alias("difference")
    return (
        validation.pair_recounts(
            counts, ["row_id", "title", *line_columns], RECOUNTED_COLUMNS
        )
        .filter(col("stored_count") != col("recounted"))
        .select(
            "row_id",
            "recount",
            "title",
            "stored_count",
            "recounted",
            difference,
            *line_columns,
        )
    )


def count_mismatch_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sentence or token counts that do not match the lyrics, with the difference."""
    return find_count_mismatches(recount_lyrics(read_tracks(spark, data_dir)))


def stored_count_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the counting rule that reproduces each of a track's stored counts.

    The source is inconsistent about counting empty lines and punctuation. The rule is 'other' if
    no recomputed count matches, and null if the stored count is missing or not an integer.
    """

    def infer_rule(column: str, *candidates: str) -> Column:
        stored_count = whole(col(column))
        matches = [
            when(stored_count == col(candidate), candidate) for candidate in candidates
        ]
        return coalesce(*matches, when(stored_count.isNotNull(), "other"))

    return _with_lyrics_counts(
        read_tracks(spark, data_dir), "n_sentences", "n_tokens"
    ).select(
        "row_id",
        infer_rule("n_sentences", "filled_lines", "total_lines").alias("sentence_rule"),
        infer_rule("n_tokens", "token_count", "word_count").alias("token_rule"),
    )


def stored_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how well stored sentence and token counts match the three recomputed counts."""
    counts = recount_lyrics(read_tracks(spark, data_dir))
    pairs = validation.pair_recounts(counts, ["row_id"], RECOUNTED_COLUMNS)
    return validation.summarise_recounts(pairs, RECOUNTED_COLUMNS)


def overfull_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's albums with tracks that the music store lists under another release.

    The lyrics source tends to assign standalone tracks to an album. ``n_singles`` counts the
    mismatched tracks that the store sells as singles.
    """
    album, release = (
        strip(normalize_punctuation(col(name))) for name in ("album", "album_name")
    )
    album_mismatch = album != release
    return (
        drop_incomplete(read_tracks(spark, data_dir), ["id_artist", "album"])
        .groupBy("id_artist", "album")
        .agg(
            count("*").alias("n_tracks"),
            count_if(album_mismatch).alias("n_misfiled"),
            count_if(album_mismatch & (col("album_type") == "single")).alias(
                "n_singles"
            ),
        )
        .filter(col("n_misfiled") > 0)
    )


def career_starts(artists: DataFrame) -> DataFrame:
    """Return ``id_artist`` and ``active_start`` for artists with a parseable career start date."""
    start_date = parse_date(col("active_start")).alias("active_start")
    return artists.select(col("id_author").alias("id_artist"), start_date).dropna()


def tracks_before_career_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks dated before their artist's career start year.

    Falls back to the earliest start year across all artists if the artist's is unknown.
    """
    start_years = career_starts(read_artists(spark, data_dir)).select(
        "id_artist", year("active_start").alias("own_start")
    )
    track_years = read_tracks(spark, data_dir).select(
        "row_id", "id_artist", parse_whole(col("year")).alias("year")
    )
    return (
        lookup_join(track_years, start_years, ["id_artist"], salt_by="row_id")
        .select(
            *track_years.columns,
            coalesce("own_start", start_years.agg(F.min("own_start")).scalar()).alias(
                "start_year"
            ),
            when(isnull("own_start"), "earliest").otherwise("artist").alias("basis"),
        )
        .filter(col("year") < col("start_year"))
    )


def has_bad_year() -> Column:
    """Return whether a track's year is non-null but unparseable or out of range."""
    in_range = parse_whole(col("year")).between(*catalogue.VALID_RANGES["year"])
    return col("year").isNotNull() & ~coalesce(in_range, lit(False))


def artist_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the main data quality issues per artist to help prioritize cleanup."""
    tracks = read_tracks(spark, data_dir)
    is_misdetected = col("language").isin(*catalogue.MISDETECTED_ITALIAN)
    flagged = drop_incomplete(tracks, ["id_artist"]).select(
        "row_id",
        "id",
        "id_artist",
        has_bad_year().alias("bad_year"),
        coalesce(is_misdetected, lit(False)).alias("wrong_language"),
        has_title_mismatch().alias("title_mismatch"),
    )
    issue_columns = ["shared_id", "bad_year", "wrong_language", "title_mismatch"]
    artist_ids = read_artists(spark, data_dir).select("id_author")
    return (
        lookup_join(flagged, repeated_keys(tracks, ["id"]), ["id"], salt_by="row_id")
        .withColumn("shared_id", col("n_rows").isNotNull())
        .groupBy("id_artist")
        .agg(
            count("*").alias("n_tracks"),
            *[count_if(name).alias(name) for name in issue_columns],
            (count_if(~greatest(*issue_columns)) / count("*")).alias("clean_share"),
        )
        .join(artist_ids, col("id_artist") == col("id_author"), "left")
        .withColumn("is_listed", col("id_author").isNotNull())
        .select("id_artist", "is_listed", "n_tracks", *issue_columns, "clean_share")
    )

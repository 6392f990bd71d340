"""Catalogue curation jobs: deduplicate and clean songs, and merge in new deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    when,
)

from tunesift import catalogue
from tunesift.functions.casts import to_whole
from tunesift.functions.text import normalize_punctuation
from tunesift.functions.titles import name_key
from tunesift.operators.duplicates import first_copies
from tunesift.operators.joins import lookup_join
from tunesift.operators.partitioning import repartition_if_small
from tunesift.operators.ranking import find_unused_range_start, with_row_index
from tunesift.plans.credits import lead_artist_keys
from tunesift.plans.identity import SONG_KEY
from tunesift.plans.repair import repair_tracks
from tunesift.plans.swearing import collect_lexicons
from tunesift.sources import deliveries, schemas
from tunesift.sources.outputs import get_output_folder
from tunesift.sources.tables import read_artists, read_deliveries, read_tracks
from tunesift.storage import Workspace, stage

_RECORD_KEY = ["file_id", "record_no"]


def _assign_song_ids(tracks: DataFrame) -> DataFrame:
    """Return each song's first ``row_id`` and a unique ``song_id``.

    The first song with a given ``id`` keeps it; all other songs get a generated id.
    """
    songs = stage(first_copies(tracks, SONG_KEY, "row_id"))
    first_per_id = stage(
        songs.dropna(subset="id").groupBy("id").agg(F.min("row_id").alias("row_id"))
    )
    numeric_id = regexp_extract("id", r"\ATR([0-9]{1,19})\z", 1).try_cast("long")
    needs_new_id = stage(songs.join(first_per_id, "row_id", "anti"))
    start = find_unused_range_start(
        first_per_id.select(numeric_id), needs_new_id.count()
    )
    new_id = concat(lit("TR"), col("song_id") + start)
    reassigned = with_row_index(needs_new_id, ["row_id"], "song_id").withColumn(
        "song_id", new_id
    )
    unchanged = songs.join(first_per_id, "row_id", "semi").withColumn(
        "song_id", col("id")
    )
    id_changed = ~col("song_id").eqNullSafe(col("id"))
    return unchanged.unionByName(reassigned).select(
        "row_id",
        struct(*SONG_KEY).alias("song"),
        "song_id",
        id_changed.alias("id_changed"),
    )


def _link_lead_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the distinct song-artist pairs that match on artist id or lead artist name."""
    by_id = songs.select("song_id", col("id_artist").alias("id_author"))
    by_name = songs.select("song_id", explode(lead_artist_keys()).alias("name"))
    artist_keys = artists.select("id_author", name_key(col("name")).alias("name"))
    id_matches = lookup_join(
        by_id, artist_keys.drop("name"), ["id_author"], salt_by="song_id", how="inner"
    )
    name_matches = lookup_join(
        by_name, artist_keys, ["name"], salt_by="song_id", how="inner"
    )
    return name_matches.drop("name").unionByName(id_matches).distinct()


def catalogue_curation_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate songs, assign unique ids, set out-of-range values to null and link lead artists.

    Publishes ``songs``, ``lead_links``, and ``track_songs``, which maps source tracks to songs.
    """
    tracks = read_tracks(spark, data_dir)
    artists = read_artists(spark, data_dir)
    song_ids = stage(_assign_song_ids(tracks))
    cleaned_columns = {
        name: _null_if_out_of_range(name, *bounds)
        for name, bounds in catalogue.VALID_RANGES.items()
    }
    deduplicated = lookup_join(
        tracks, song_ids.drop("song"), ["row_id"], salt_by="row_id", how="inner"
    )
    track_keys = tracks.select("row_id", struct(*SONG_KEY).alias("song"))
    track_songs = lookup_join(
        track_keys, song_ids.select("song", "song_id"), ["song"], salt_by="row_id"
    )
    with get_output_folder(
        spark, output_dir, "catalogue_curation_job"
    ).replace() as run:
        tables = {
            "songs": deduplicated.withColumns(cleaned_columns),
            "track_songs": track_songs.drop("song"),
        }
        run.write(
            "lead_links", _link_lead_artists(run.write_all(tables)["songs"], artists)
        )
    leads = (
        run.read("lead_links")
        .groupBy("song_id")
        .agg(collect_list("id_author").alias("leads"))
    )
    lead_artists = sort_array(coalesce("leads", array())).alias("lead_artists")
    songs_with_leads = run.read("songs").join(leads, "song_id", "left")
    return songs_with_leads.select(
        "row_id",
        "song_id",
        "id_changed",
        "year",
        "month",
        "stats_pageviews",
        lead_artists,
    )


def _null_if_out_of_range(
    name: str, min_value: float, max_value: float | None
) -> Column:
    value = to_whole(col(name), schemas.TRACKS[name])
    return when(
        value.between(min_value, value if max_value is None else max_value), value
    )


def _classify_records(tracks: DataFrame, records: DataFrame) -> DataFrame:
    """Assign each record an ``outcome`` based on whether its song and id have been seen before."""
    song_key = struct(
        "id", "name_artist", normalize_punctuation(col("title")).alias("title")
    )
    existing = tracks.select("id", song_key.alias("song"))
    incoming = records.select(*_RECORD_KEY, "id", song_key.alias("song"))

    def flag_first_seen(key: str) -> DataFrame:
        earliest = incoming.groupBy(key).agg(
            F.min(struct(*_RECORD_KEY)).alias("record")
        )
        unseen = earliest.join(existing.select(key).distinct(), key, "anti")
        return unseen.select("record.*", lit(True).alias(f"new_{key}"))

    outcome = (
        when(isnull("new_song"), "repeat")
        .when(isnull("new_id") & isnotnull("id"), "id_clash")
        .otherwise("new")
    )
    flagged = incoming.join(flag_first_seen("song"), _RECORD_KEY, "left").join(
        flag_first_seen("id"), _RECORD_KEY, "left"
    )
    return flagged.select(*_RECORD_KEY, outcome.alias("outcome"))


def _deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate files by name and content hash, keeping the lowest ``file_id``."""
    first_files = files.groupBy("file_name", sha2("csv_text", 256)).agg(
        F.min("file_id").alias("file_id")
    )
    return lookup_join(
        files,
        stage(first_files.select("file_id")),
        ["file_id"],
        salt_by="file_id",
        how="inner",
    )


def catalogue_update_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append delivered songs that are not yet in the catalogue, and return each record's outcome.

    Publishes the repaired ``tracks`` including the new rows, ``outcomes`` and ``quarantine``.
    """
    tracks = read_tracks(spark, data_dir)
    file_columns = ["file_id", "file_name"]
    files = _deduplicate_files(
        repartition_if_small(read_deliveries(spark, data_dir, "track_files"), "file_id")
    )
    folder = get_output_folder(spark, output_dir, "catalogue_update_job")
    with Workspace(spark) as workspace, folder.replace() as run:
        lexicons = workspace.stage(collect_lexicons(tracks))
        parsed = workspace.stage(deliveries.parse_track_records(files, file_columns))
        records = deliveries.select_accepted_records(parsed)
        start = find_unused_range_start(tracks.select("row_id"), records.count())
        indexed = with_row_index(
            _classify_records(tracks, records), _RECORD_KEY, "row_id"
        )
        outcomes = workspace.stage(indexed.withColumn("row_id", col("row_id") + start))
        classified = workspace.stage(
            lookup_join(records, outcomes, _RECORD_KEY, salt_by="record_no")
        )
        repaired = workspace.stage(repair_tracks(classified, lexicons))
        is_new = col("outcome") != "repeat"
        row_id = when(is_new, col("row_id")).alias("row_id")
        report_columns = (
            "id",
            "title",
            "language",
            "year",
            *catalogue.SWEAR_COUNT_COLUMNS.values(),
        )
        new_tracks = repaired.filter(is_new).select(*schemas.TRACKS)
        tables = {
            "tracks": repair_tracks(tracks, lexicons).unionByName(new_tracks),
            "outcomes": repaired.select(
                *_RECORD_KEY, "outcome", row_id, *report_columns
            ),
            "quarantine": deliveries.select_rejected_records(parsed, file_columns),
        }
        run.write_all(tables)
    return run.read("outcomes")

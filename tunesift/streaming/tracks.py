"""Streaming jobs for incoming tracks: duplicate ids, swear word totals and cluster assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    struct,
)

from tunesift.catalogue import SONG_KEY_COLUMNS, SWEAR_COUNT_COLUMNS
from tunesift.operators.clustering.assignment import (
    ASSIGNMENTS_SCHEMA,
    assign_to_centres,
)
from tunesift.operators.clustering.validity import cluster_centres
from tunesift.operators.duplicates import repeat_kind
from tunesift.operators.features import FeatureModel
from tunesift.operators.lexicons import LexiconMatcher, total_occurrences
from tunesift.operators.partitioning import repartition_if_small
from tunesift.plans.identity import SONG_KEY
from tunesift.plans.preparation import PreparedTracks
from tunesift.plans.scoring import labelled_points
from tunesift.plans.swearing import collect_lexicons
from tunesift.session import create_small_dataframe
from tunesift.sources import schemas
from tunesift.sources.outputs import Version, get_output_folder
from tunesift.sources.tables import read_track_groups, read_tracks
from tunesift.streaming.incremental import (
    IncrementalTable,
    sum_by_key,
    get_or_create_static_tables,
    empty_like,
    read_stream,
    process_available_batches,
)


def _read_track_stream(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Stream only ``row_id`` and the given columns, since ``foreachBatch`` can't prune the scan."""
    required_columns = {name: schemas.TRACKS[name] for name in ("row_id", *columns)}
    return read_stream(spark, data_dir, "tracks", required_columns)


def stream_duplicate_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect and classify duplicate track ids as tracks arrive.

    State is keyed by id and song, so an id with many songs is spread across partitions. The state
    also identifies new songs, so each batch writes only its increment to ``id_totals``.
    """
    folder = get_output_folder(spark, output_dir, "stream_duplicate_ids")
    # Count each track twice: once for its song, and once under a null song for the per-id total.
    song_keys = explode(array(struct(*SONG_KEY_COLUMNS), lit(None)))
    counts_df = (
        _read_track_stream(spark, data_dir, *SONG_KEY)
        .dropna(subset="id")
        .select(
            "id", "row_id", song_keys.alias("song"), current_timestamp().alias("batch")
        )
        .groupBy("id", "song")
        .agg(
            count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .withColumn("n_songs", (col("is_new") & isnotnull("song")).cast("long"))
    )
    totals_table = IncrementalTable(
        folder,
        "id_totals",
        _merge_totals_by_id(empty_like(counts_df)),
        _merge_totals_by_id,
    )
    process_available_batches(
        counts_df,
        folder,
        lambda updates_df, version: totals_table.add(
            version, _merge_totals_by_id(updates_df)
        ),
    )
    kind = repeat_kind(col("n_rows"), col("n_songs")).alias("kind")
    duplicates_df = totals_table.read().filter(col("n_rows") > 1)
    return duplicates_df.select(
        "id", "n_rows", "n_songs", kind, "first_row_id", "last_row_id"
    )


def _merge_totals_by_id(rows: DataFrame) -> DataFrame:
    """Merge cumulative row counts, incremental song counts and ``row_id`` bounds per id."""
    return rows.groupBy("id").agg(
        F.max("n_rows").alias("n_rows"),
        F.sum("n_songs").alias("n_songs"),
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
    )


def stream_swear_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each artist's swear word totals, using lexicons built once on the first run."""
    folder = get_output_folder(spark, output_dir, "stream_swear_totals")
    static_tables = get_or_create_static_tables(
        folder, lambda: {"lexicons": collect_lexicons(read_tracks(spark, data_dir))}
    )
    matcher = LexiconMatcher(static_tables.read("lexicons"))
    hits = col("hits")

    def aggregate_by_artist(tracks_df: DataFrame) -> DataFrame:
        return (
            matcher.with_hits(tracks_df.dropna(subset="id_artist"), "lyrics", "row_id")
            .groupBy("id_artist")
            .agg(
                count("*").alias("n_tracks"),
                count_if(array_size(hits) > 0).alias("swearing_tracks"),
                *[
                    F.sum(total_occurrences(hits, lexicon)).alias(column)
                    for lexicon, column in SWEAR_COUNT_COLUMNS.items()
                ],
            )
        )

    stream_df = _read_track_stream(spark, data_dir, "id_artist", "lyrics")
    initial_df = empty_like(aggregate_by_artist(empty_like(stream_df)))
    totals_table = IncrementalTable(
        folder, "swear_totals", initial_df, sum_by_key("id_artist")
    )

    def update_totals(batch_df: DataFrame, version: Version) -> None:
        totals_table.add(
            version, aggregate_by_artist(repartition_if_small(batch_df, "row_id"))
        )

    process_available_batches(stream_df, folder, update_totals)
    return totals_table.read()


def stream_cluster_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign incoming tracks to the nearest ``track_groups`` cluster centre without refitting."""
    folder = get_output_folder(spark, output_dir, "stream_cluster_assignment")

    def build_model_tables() -> dict[str, DataFrame]:
        prepared = PreparedTracks.load(spark, data_dir)
        labelled_df = labelled_points(prepared, read_track_groups(spark, data_dir))
        return {
            "feature_model": create_small_dataframe(
                spark, [(prepared.model.to_json(),)], "json string"
            ),
            "centres": cluster_centres(labelled_df).drop("labelling"),
        }

    static_tables = get_or_create_static_tables(folder, build_model_tables)
    model = FeatureModel.from_json(static_tables.read("feature_model").first().json)
    centres_df = static_tables.read("centres")
    assignments_table = IncrementalTable(
        folder, "assignments", create_small_dataframe(spark, [], ASSIGNMENTS_SCHEMA)
    )

    def assign_clusters(batch_df: DataFrame, version: Version) -> None:
        assignments_table.add(
            version, assign_to_centres(model.vectors(batch_df), centres_df)
        )

    process_available_batches(
        _read_track_stream(spark, data_dir, *model.columns), folder, assign_clusters
    )
    return assignments_table.read()

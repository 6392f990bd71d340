"""Streaming jobs for delivered files: track ingestion, daily quality metrics and artist upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    sha2,
    unix_seconds,
)

from tunesift.catalogue import ARTIST_DATE_COLUMNS
from tunesift.functions.casts import parse_date
from tunesift.plans.quality import has_bad_year
from tunesift.session import run_concurrently, create_small_dataframe
from tunesift.sources import deliveries, schemas
from tunesift.sources.outputs import OutputFolder, Version, get_output_folder
from tunesift.sources.tables import read_artists
from tunesift.storage import Workspace, materialize
from tunesift.streaming.incremental import (
    IncrementalTable,
    get_or_create_static_tables,
    keep_latest,
    empty_like,
    read_stream,
    process_available_batches,
)

_FILE_COLUMNS = ["file_id", "file_name"]
_FINGERPRINT_COLUMNS = ["file_name", "digest"]
_SECONDS_PER_DAY = 24 * 60 * 60


def _create_append_only_table(
    folder: OutputFolder, name: str, schema: str
) -> IncrementalTable:
    return IncrementalTable(
        folder, name, create_small_dataframe(folder.spark, [], schema)
    )


def quarantine(folder: OutputFolder) -> IncrementalTable:
    """Return the table of rejected records, with their file, position, reason and raw text."""
    schema = (
        "file_id long, file_name string, record_no long, reason string, record string"
    )
    return _create_append_only_table(folder, "quarantine", schema)


def stream_track_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming track file exactly once, even if it is redelivered.

    Files are deduplicated by name and the SHA-256 of their content; only these keys are kept in
    the state store. Maintains the ``tracks`` and ``quarantine`` tables.
    """
    folder = get_output_folder(spark, output_dir, "stream_track_file_ingest")
    columns = {"file_name": "string", "record_no": "bigint", **schemas.TRACK_SOURCE}
    tracks_table = _create_append_only_table(folder, "tracks", schemas.to_ddl(columns))

    def ingest_batch(batch_df: DataFrame, version: Version) -> None:
        with Workspace(batch_df.sparkSession) as workspace:
            parsed_df = deliveries.parse_track_records(
                batch_df, ["file_id", *_FINGERPRINT_COLUMNS]
            )
            records_df = workspace.stage(parsed_df)
            min_ids_df = records_df.groupBy(_FINGERPRINT_COLUMNS).agg(
                F.min("file_id").alias("file_id")
            )
            rejected_df = deliveries.select_rejected_records(
                records_df, _FINGERPRINT_COLUMNS
            ).join(min_ids_df, _FINGERPRINT_COLUMNS)
            run_concurrently(
                spark,
                lambda: tracks_table.add(
                    version,
                    deliveries.select_accepted_records(records_df).select(*columns),
                ),
                lambda: quarantine(folder).add(version, rejected_df.drop("digest")),
            )

    stream_df = read_stream(spark, data_dir, "track_files", schemas.DELIVERIES)
    stream_df = stream_df.withColumn("digest", sha2("csv_text", 256))
    # dropDuplicates picks an arbitrary copy within a batch, so keep all ids to find the smallest.
    metadata_df = stream_df.withColumn("csv_text", lit(""))
    process_available_batches(
        stream_df.dropDuplicates(_FINGERPRINT_COLUMNS).union(metadata_df),
        folder,
        ingest_batch,
    )
    return tracks_table.read()


def count_daily_quality(files_df: DataFrame) -> DataFrame:
    """Count files, accepted and rejected records, null lyrics and bad years per UTC export day."""
    is_accepted = deliveries.is_accepted()
    epoch_day = floor(unix_seconds("exported_at") / _SECONDS_PER_DAY).cast("int")
    required_columns = {name: schemas.TRACK_SOURCE[name] for name in ("lyrics", "year")}
    return (
        deliveries.parse_records(
            files_df, required_columns, ["exported_at"], delimiter=","
        )
        .groupBy(date_from_unix_date(epoch_day).alias("export_day"))
        .agg(
            count_if(coalesce("record_no", lit(1)) == 1).alias("n_files"),
            count_if(is_accepted).alias("n_accepted"),
            count_if(deliveries.is_rejected()).alias("n_rejected"),
            count_if(is_accepted & col("lyrics").isNull()).alias("no_lyrics"),
            count_if(is_accepted & has_bad_year()).alias("bad_year"),
        )
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update data quality counts per export day as track files arrive.

    The state is one row per day, so no watermark is needed and late files are always counted.
    """
    folder = get_output_folder(spark, output_dir, "stream_daily_quality")
    counts_df = count_daily_quality(
        read_stream(spark, data_dir, "track_files", schemas.DELIVERIES)
    )
    deduplicate = keep_latest(["export_day"], ["n_files"])
    quality_table = IncrementalTable(
        folder, "daily_quality", empty_like(counts_df), deduplicate
    )
    process_available_batches(
        counts_df,
        folder,
        lambda updates_df, version: quality_table.add(version, updates_df),
    )
    return quality_table.read()


def stream_artist_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each artist's latest export into a copy of the artists table, replacing the whole row.

    Precedence depends only on record values, so late and duplicate deliveries are safe.
    Maintains the ``artists`` and ``quarantine`` tables.
    """
    folder = get_output_folder(spark, output_dir, "stream_artist_upsert")
    order_columns = {
        "exported_at": "timestamp",
        "file_id": "bigint",
        "record_no": "bigint",
    }
    initial_df = read_artists(spark, data_dir).withColumns(
        {
            **{name: parse_date(col(name)) for name in ARTIST_DATE_COLUMNS},
            **{
                name: lit(None).cast(data_type)
                for name, data_type in order_columns.items()
            },
        }
    )
    deduplicate = keep_latest(["id_author"], list(order_columns))
    static_tables = get_or_create_static_tables(folder, lambda: {"artists": initial_df})
    artists_table = IncrementalTable(
        folder, "artists", static_tables.read("artists"), deduplicate
    )

    def upsert_batch(batch_df: DataFrame, version: Version) -> None:
        records_df = materialize(
            deliveries.parse_artist_records(batch_df, [*_FILE_COLUMNS, "exported_at"])
        )
        updates_df = deliveries.select_accepted_records(records_df).select(
            initial_df.columns
        )
        run_concurrently(
            spark,
            lambda: artists_table.add(version, deduplicate(updates_df)),
            lambda: quarantine(folder).add(
                version, deliveries.select_rejected_records(records_df, _FILE_COLUMNS)
            ),
        )

    process_available_batches(
        read_stream(spark, data_dir, "artist_files", schemas.DELIVERIES),
        folder,
        upsert_batch,
    )
    return artists_table.read().drop("exported_at", "record_no")

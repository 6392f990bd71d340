"""Test that stream output is independent of arrival order, batching, restarts and crashes."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows_equal
from tests.support.tables import TABLES, read_rows, write_rows
from tunesift.sources import files
from tunesift.sources.outputs import OutputFolder
from tunesift.streaming import deliveries, incremental, tracks

STREAMS = {
    deliveries.stream_track_file_ingest: "track_files",
    deliveries.stream_daily_quality: "track_files",
    deliveries.stream_artist_upsert: "artist_files",
    tracks.stream_duplicate_ids: "tracks",
    tracks.stream_swear_totals: "tracks",
    tracks.stream_cluster_assignment: "tracks",
}

# These streams fit lexicons or statistics on the full table, so all rows must exist at startup.
PREFITTED_STREAMS = (tracks.stream_swear_totals, tracks.stream_cluster_assignment)


def _stage_incremental_input(source_dir, target_dir, stream_table):
    """Copy the static tables and return a function that writes one of three shuffled input parts."""
    for table in TABLES.keys() - {stream_table}:
        write_rows(
            target_dir / f"{table}.parquet", TABLES[table], read_rows(source_dir, table)
        )
    rows = read_rows(source_dir, stream_table)
    if stream_table != "tracks":
        rows += [{**row, "file_id": -row["file_id"]} for row in rows[:10]]
    random.Random(1).shuffle(rows)

    def write_part(part):
        write_rows(
            target_dir / f"{stream_table}.parquet/{part}.parquet",
            TABLES[stream_table],
            rows[part::3],
        )

    return write_part


def _crash_in_second_batch(patch, after_commit):
    create_marker = files.create_marker

    def create_marker_with_crash(spark, path):
        should_crash = "/output/_committed/00000001-" in path
        if after_commit or not should_crash:
            create_marker(spark, path)
        if should_crash:
            raise OSError("a crash that is made up for the test")

    patch.setattr(files, "create_marker", create_marker_with_crash)


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_stream_recovers_from_crashes_and_handles_late_files(
    spark, monkeypatch, sample_dir, tmp_path, stream
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    write_part = _stage_incremental_input(
        sample_dir, tmp_path / "data", STREAMS[stream]
    )
    initial_parts, late_parts = (
        ((0, 1, 2), ()) if stream in PREFITTED_STREAMS else ((0, 1), (2,))
    )
    with monkeypatch.context() as batch_patch:
        batch_patch.setattr(incremental, "MAX_BYTES_PER_BATCH", 1)
        batch_patch.setattr(incremental, "BATCHES_PER_SNAPSHOT", 2)
        for part in initial_parts:
            write_part(part)
        for after_commit in (False, True):
            with monkeypatch.context() as crash_patch:
                _crash_in_second_batch(crash_patch, after_commit)
                with pytest.raises(StreamingQueryException, match="crash"):
                    stream(spark, data_dir, output_dir)
        for part in late_parts:
            write_part(part)
        resumed_df = stream(spark, data_dir, output_dir)
        noop_rerun_df = stream(spark, data_dir, output_dir)
    assert [
        version.number for version in OutputFolder(spark, output_dir).versions()
    ] == [0, 1, 2]
    single_batch_rows = stream(spark, data_dir).collect()
    assert_rows_equal(resumed_df, single_batch_rows)
    assert_rows_equal(noop_rerun_df, single_batch_rows)


def test_late_tracks_are_assigned_without_refitting(spark, small_dir, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    _stage_incremental_input(small_dir, tmp_path / "data", "tracks")(0)
    initial_rows = tracks.stream_cluster_assignment(
        spark, data_dir, output_dir
    ).collect()
    track = read_rows(data_dir, "tracks")[0]
    late_tracks = [
        {**track, "row_id": -1},
        {**track, "row_id": -2, "bpm": 1e6, "language": "new"},
    ]
    write_rows(
        tmp_path / "data/tracks.parquet/late.parquet", TABLES["tracks"], late_tracks
    )
    updated_df = tracks.stream_cluster_assignment(spark, data_dir, output_dir)
    duplicate_rows = [
        (-1, *row[1:]) for row in initial_rows if row.row_id == track["row_id"]
    ]
    assert_rows_equal(updated_df.filter("row_id <> -2"), initial_rows + duplicate_rows)
    assert updated_df.filter("row_id = -2").first().distance > 1000

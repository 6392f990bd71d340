"""Tests for table and CSV readers, output publishing, shared storage and the CLI."""

import csv
import math

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import read_rows, write_rows
from tunesift import cli, storage
from tunesift.jobs.audit import tracks_audit_job
from tunesift.plans.preparation import track_feature_vectors
from tunesift.plans.zones import artist_zones
from tunesift.sources import files, schemas
from tunesift.sources.delimited import MalformedFileError, read_delimited
from tunesift.sources.outputs import OutputFolder
from tunesift.sources.tables import read_artists, read_tracks


def _csv_path(folder, name):
    return folder / f"{name}.csv"


def _write_csv(path, column_names, rows, encoding="utf-8", **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        records = [[row[name.lower()] for name in column_names] for row in rows]
        csv.writer(file, **dialect).writerows([column_names, *records])


def _expected_after_round_trip(value):
    return (
        None
        if value == "" or isinstance(value, float) and not math.isfinite(value)
        else value
    )


def test_tracks_read_from_csv_match_source_table(spark, data_dir, tmp_path):
    tracks = read_rows(data_dir, "tracks")
    column_names = [
        name.replace("_it", "_IT") for name in reversed(schemas.TRACK_SOURCE)
    ]
    csv_dir = _csv_path(tmp_path, "tracks")
    _write_csv(csv_dir / "b.csv", column_names, tracks[50:], lineterminator="\r\n")
    _write_csv(
        csv_dir / "a.csv", column_names, tracks[:50], "utf-8-sig", lineterminator="\n"
    )
    tracks_df = read_tracks(spark, str(tmp_path))
    assert dict(tracks_df.dtypes) == schemas.TRACKS
    assert_rows_equal(
        tracks_df,
        [
            (
                row_id,
                *(
                    _expected_after_round_trip(track[name])
                    for name in schemas.TRACK_SOURCE
                ),
            )
            for row_id, track in enumerate(tracks)
        ],
    )


@pytest.mark.parametrize("delimiter", [";", ",", "\t", "|"])
def test_csv_delimiter_is_detected(spark, sample_dir, tmp_path, delimiter):
    artists = read_rows(sample_dir, "artists")
    path = _csv_path(tmp_path, "artists")
    _write_csv(path, list(schemas.ARTISTS), artists, delimiter=delimiter)
    assert_rows_equal(
        read_artists(spark, str(tmp_path)), [artist.values() for artist in artists]
    )


def test_reader_skips_blank_lines_and_rejects_mismatched_headers(spark, tmp_path):
    schema = {"a": "bigint", "b": "string"}
    (tmp_path / "1.csv").write_bytes(b'a,b\r\n\r\n1,"x\r\ny"\r\n2,\r\n')
    assert_rows_equal(
        read_delimited(spark, str(tmp_path), schema), [(1, "x\r\ny"), (2, None)]
    )
    (tmp_path / "2.csv").write_bytes(b"b,a\nx,3\n")
    with pytest.raises(schemas.SchemaError, match="another header"):
        read_delimited(spark, str(tmp_path), schema)


@pytest.mark.parametrize(
    ("record", "reason"),
    [
        ("x," * 45 + "surplus", "record 2 .* too many or too few"),
        ("x," * 45, "record 2 .* too many or too few"),
        ("x," * 43 + "short", "record 2 .* too many or too few"),
        ('"open,' + "x," * 43 + "x", "unclosed quote"),
        ("x," * 44 + '"open', "unclosed quote"),
        ('"two\nlines"more,' + "x," * 43 + "x", "text after a closing quote"),
    ],
)
def test_job_fails_on_malformed_record(spark, tmp_path, record, reason):
    # The malformed records are synthetic.
    lines = [
        ",".join(schemas.TRACK_SOURCE),
        '"a\n""b""\n",5" disc,' + "x," * 42 + "x",
        record,
    ]
    _csv_path(tmp_path, "tracks").write_text("\n".join([*lines, "x," * 44 + "x\n"]))
    with pytest.raises(MalformedFileError, match=reason):
        tracks_audit_job(spark, str(tmp_path))


def test_types_are_inferred_without_explicit_schema(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "n;x.y;flag;word;none\n 1;2.0;TRUE;1;\n-2;NaN;false;one;NaN\n"
    )
    df = read_delimited(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert_rows_equal(df, [(1, 2.0, True, "1", None), (-2, None, False, "one", None)])


def test_job_fails_on_missing_source_column(spark, tmp_path):
    schema_without_bpm = {
        name: dtype for name, dtype in schemas.TRACKS.items() if name != "bpm"
    }
    write_rows(tmp_path / "table/tracks.parquet", schema_without_bpm, [])
    _write_csv(_csv_path(tmp_path / "text", "tracks"), list(schema_without_bpm), [])
    for folder in ("table", "text"):
        with pytest.raises(schemas.SchemaError, match="absent columns: bpm"):
            tracks_audit_job(spark, str(tmp_path / folder))


def test_clustering_fails_on_undeclared_column(spark, tmp_path):
    write_rows(tmp_path / "tracks.parquet", {**schemas.TRACKS, "mood": "double"}, [])
    with pytest.raises(schemas.SchemaError, match="undeclared columns: mood"):
        track_feature_vectors(spark, str(tmp_path))


def test_artist_zones_require_only_id_and_region(spark, tmp_path):
    artist = {"id_author": "ART1", "region": "Marche"}
    write_rows(tmp_path / "artists.parquet", dict.fromkeys(artist, "string"), [artist])
    assert_rows_equal(
        artist_zones(spark, str(tmp_path)), [("ART1", "Marche", "Center")]
    )


def test_only_successful_runs_replace_current_output(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.current()
    for size in (1, 2):
        with folder.replace() as run:
            run.write("numbers", spark.range(size))
    with pytest.raises(KeyError), folder.replace() as run:
        run.write("numbers", spark.range(3))
        raise KeyError("a failure that is made up for the test")
    assert folder.current().read("numbers").count() == 2
    assert spark.read.parquet(str(tmp_path / "current/numbers")).count() == 2


def test_intermediate_data_is_staged_in_configured_folder(spark):
    configured_dir = spark.conf.get(storage.SHARED_FOLDER_SETTING)
    assert configured_dir in storage.get_shared_folder(spark)
    assert all(
        configured_dir in path for path in storage.stage(spark.range(1)).inputFiles()
    )


def test_workspace_deletes_staged_tables_on_exit(spark):
    with storage.Workspace(spark) as workspace:
        paths = workspace.stage(spark.range(1)).inputFiles()
    assert paths and not any(files.exists(spark, path) for path in paths)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_local_temp_folder_is_rejected_for_cluster_masters(master):
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage._create_temp_folder(master)


def test_cli_lists_and_runs_queries_and_jobs(spark, small_dir, tmp_path, capsys):
    cli.main(["list"])
    commands = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"tracks_audit_job", "stream_artist_upsert", "top_albums"} <= commands
    for name, table in (("top_albums", "top_albums"), ("read_artist_files", "artists")):
        cli.main(["run", name, "--data", small_dir, "--output", str(tmp_path / name)])
        assert (
            OutputFolder(spark, str(tmp_path / name)).current().read(table).count() > 0
        )

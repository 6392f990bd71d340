"""Tests for catalogue curation, catalogue updates and schemaless loading, using synthetic rows."""

import csv
import io

import pytest

from tests.support import records
from tests.support.compare import assert_rows_equal
from tests.support.tables import make_delivery, read_rows, write_catalogue
from tunesift.jobs.curation import catalogue_curation_job, catalogue_update_job
from tunesift.jobs.ingest import malformed_file_records, schemaless_load_job
from tunesift.sources import schemas
from tunesift.sources.outputs import OutputFolder


def _rows(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def _to_csv_text(*songs):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("id", "name_artist", "title", "language", "lyrics"), *songs]
    )
    return buffer.getvalue()


def test_curation_deduplicates_songs_and_assigns_ids_and_lead_artists(spark, tmp_path):
    tracks = _rows(
        "row_id id name_artist title id_artist full_title year month stats_pageviews",
        (
            4,
            "TR7",
            "Zox",
            "Luma",
            "A1",
            "Luma by Zox & D’Orz (Ft. Vek)",
            "2016.0",
            3.0,
            9.0,
        ),
        (6, "TR7", "Zox", "Luma", "A3", None, "1999", 1.0, 1.0),
        (5, "TR7", "Zox", "Oro", "A9", "Oro by Nobody", "1900", 13.0, -1.0),
        (8, None, None, None, "A3", None, "x", 2.5, None),
        (9, None, None, None, None, None, None, None, None),
        (1, f"TR{2**63 - 1}", "Vek", "Sera", None, "Sera by VEK", " 2025 ", 12.0, 0.0),
    )
    artists = _rows(
        "id_author name", ("A1", "zox"), ("A2", "d_orz"), ("A3", "vek"), ("A0", "vek")
    )
    data_dir = write_catalogue(tmp_path / "data", tracks=tracks, artists=artists)
    result = catalogue_curation_job(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        result.drop("song_id"),
        [
            (1, False, 2025, 12, 0, ["A0", "A3"]),
            (4, False, 2016, 3, 9, ["A1", "A2"]),
            (5, True, None, None, None, []),
            (8, True, None, None, None, ["A3"]),
        ],
    )
    song_ids = dict(result.select("row_id", "song_id").collect())
    assert len(set(song_ids.values())) == 4 and song_ids[4] == "TR7"
    assert all(
        song_id[:2] == "TR" and song_id[2:].isdigit() for song_id in song_ids.values()
    )
    run = OutputFolder(spark, str(tmp_path / "out")).current()
    assert dict(run.read("track_songs").collect()) == {
        **song_ids,
        6: "TR7",
        9: song_ids[8],
    }
    assert set(schemas.TRACKS) < set(run.read("songs").columns)


def test_update_inserts_new_songs_idempotently(spark, tmp_path):
    tracks = _rows(
        "row_id id name_artist title swear_it_words",
        (3, "TR1", "Zox", "L'oro", "['zorf']"),
    )
    first_csv = _to_csv_text(
        ("TR1", "Zox", "L’oro", "pl", "zorf ZORF"),
        ("TR1", "Zox", "Other", "en", ""),
        ("TR2", "Vek", "Sera", "", "zorfo"),
        ("too", "short"),
        ("", "", "", "", "x"),
    )
    second_csv = _to_csv_text(
        ("TR2", "Vek", "Sera", "", ""),
        ("TR2", "Vek", "Alba", "", ""),
        ("", "", "", "", "y"),
    )
    files = [
        make_delivery(1, first_csv),
        make_delivery(2, second_csv),
        {**make_delivery(1, first_csv), "file_id": 5},
    ]
    data_dir = write_catalogue(tmp_path / "data", tracks=tracks, track_files=files)
    result = catalogue_update_job(spark, data_dir, str(tmp_path / "out"))
    assert_rows_equal(
        result.selectExpr(
            "file_id",
            "record_no",
            "outcome",
            "isnull(row_id)",
            "title",
            "language",
            "swear_it",
        ),
        [
            (1, 1, "repeat", True, "L'oro", "it", 2),
            (1, 2, "id_clash", False, "Other", "en", 0),
            (1, 3, "new", False, "Sera", None, 0),
            (1, 5, "new", False, None, None, 0),
            (2, 1, "repeat", True, "Sera", None, 0),
            (2, 2, "id_clash", False, "Alba", None, 0),
            (2, 3, "repeat", True, None, None, 0),
        ],
    )
    run = OutputFolder(spark, str(tmp_path / "out")).current()
    assert run.read("tracks").select("row_id").distinct().count() == 5
    assert_rows_equal(run.read("quarantine").select("file_id", "record_no"), [(1, 4)])

    updated_tracks = [
        row.asDict()
        for row in run.read("tracks")["row_id", "id", "name_artist", "title"].collect()
    ]
    rerun_result = catalogue_update_job(
        spark,
        write_catalogue(tmp_path / "next", tracks=updated_tracks, track_files=files),
    )
    assert {row.outcome for row in rerun_result.collect()} == {"repeat"}


def test_malformed_records_include_line_number_reason_and_raw_text(spark, tmp_path):
    text = '﻿\r\na;b\r\n"x\ny";1\n\n1;2;3\r\n4\n"q"r;5\n6;"open\n7;8\n'
    data_dir = write_catalogue(
        tmp_path, artist_files=[make_delivery(1, text), make_delivery(2, "")]
    )
    assert_rows_equal(
        malformed_file_records(spark, data_dir).drop("table_name", "file_id"),
        [
            (2, 6, "too_many_fields", 2, 3, "1;2;3"),
            (3, 7, "too_few_fields", 2, 1, "4"),
            (4, 8, "text_after_quote", 2, None, '"q"r;5'),
            (5, 9, "unclosed_quote", 2, None, '6;"open\n7;8\n'),
        ],
    )


def test_malformed_sample_records_match_reference_parser(spark, sample_dir):
    expected = [
        (table, file["file_id"], record_no)
        for table in ("track_files", "artist_files")
        for file in read_rows(sample_dir, table)
        for record_no, outcome in records.parse_file(
            file["csv_text"], {}, records.infer_delimiter(file["csv_text"])
        )
        if isinstance(outcome, str)
    ]
    assert_rows_equal(
        malformed_file_records(spark, sample_dir)["table_name", "file_id", "record_no"],
        expected,
    )


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    texts = [
        "n;x;flag;;n\n 1;2;TRUE;lost;9\nbroken\n",
        "x,flag,N\n2.5,NaN,true \n",
        "unused\n",
        "",
    ]
    data_dir = write_catalogue(
        tmp_path / "data", track_files=[make_delivery(*x) for x in enumerate(texts)]
    )
    assert_rows_equal(
        schemaless_load_job(spark, data_dir, str(tmp_path / "out")).drop("table_name"),
        [
            ("n", "bigint", 1, 1, 1.0, 1.0),
            ("x", "double", 2, 0, 2.0, 2.5),
            ("flag", "boolean", 1, 1, None, None),
            ("N", "string", 1, 1, None, None),
            ("unused", "double", 0, 2, None, None),
        ],
    )
    run = OutputFolder(spark, str(tmp_path / "out")).current()
    expected = [
        (0, 1, None, True, 1, None, 2.0),
        (1, 1, "true ", None, None, None, 2.5),
    ]
    assert_rows_equal(run.read("track_files"), expected)
    assert run.read("track_files_quarantine").first().record == "broken"


@pytest.mark.parametrize(
    "job",
    [
        catalogue_curation_job,
        catalogue_update_job,
        malformed_file_records,
        schemaless_load_job,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []

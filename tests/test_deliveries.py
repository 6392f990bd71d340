"""Test batch and streaming file ingestion against a character-by-character reference parser.

The files built here are synthetic and deliberately corrupted.
"""

from collections import Counter, defaultdict

import pytest

from tests.support import records
from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    make_delivery,
    make_edge_case_catalogue,
    random_texts,
    read_rows,
    write_catalogue,
)
from tunesift.catalogue import ARTIST_DATE_COLUMNS
from tunesift.jobs import ingest
from tunesift.sources.outputs import OutputFolder
from tunesift.sources.schemas import DATED_ARTISTS, TRACK_SOURCE
from tunesift.streaming import deliveries as streams

_FUZZ_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    ";",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "7",
    "1990",
    "è😀",
]
_TRACK_FILES = [
    "",
    "\ufeff",
    "\n\r\n",
    "id,lyrics",
    '\ufeff\r\n"lyrics",extra,id,id\r\n"a\r\n""b"",\\",x,TR1,TR2\r\n\r\n"",,,\n',
    "id,swear_it,bpm,explicit,year\nA, 2.0 ,1e2,TRUE, 2016 \nB,2.5,NaN,yes,201x\nC,1\nD,1,1,1,1,1",
    'id,title\nA,"x"y\nB,x"y"\nC,"cut off\nD,lost',
    "ID;title\nA;b\n",
    "id,lyrics\n" + 'A,"' + 'la ""la""\n' * 30_000 + '"\n' + "B,\n" * 3000,
]
_ARTIST_FILES = [
    'name|id_author|birth_date|latitude\n"a|b"|ART1|1991-02-30|45,1\nc||1991-02-28|1\n',
    "id_author\tactive_start\tlongitude\nART2\t2001-01-01\t 9.5 \nART2\t\t\nART99\tx\t1\n",
    "name;region,country\nzox;Lazio\n",
    "id_author,name\nART1,older export\nART2,same time\n",
]


@pytest.fixture(scope="module")
def corrupted_dir(tmp_path_factory):
    fuzz_texts = random_texts(_FUZZ_FRAGMENTS, count=300, longest=14)
    track_texts = [
        *_TRACK_FILES,
        *fuzz_texts,
        *(f"lyrics,year\n{text}" for text in fuzz_texts),
    ]
    track_files = [
        make_delivery(2**33 - i, text, day=1 + i % 3, hour=i % 24)
        for i, text in enumerate(track_texts)
    ]
    track_files += [
        {**track_files[5], "file_id": 1},
        {**track_files[5], "file_id": 2, "csv_text": "id\nother text\n"},
    ]
    artist_texts = [*_ARTIST_FILES, *(f"id_author;name\n{text}" for text in fuzz_texts)]
    artist_files = [
        make_delivery(i, text, day=1 if i else 9) for i, text in enumerate(artist_texts)
    ]
    return write_catalogue(
        tmp_path_factory.mktemp("corrupted"),
        artists=make_edge_case_catalogue()["artists"],
        track_files=track_files,
        artist_files=artist_files,
    )


@pytest.fixture(params=["large_dir", "corrupted_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _expected_records(files, schema):
    """Return accepted and rejected records as (file, record number, values or reason) tuples."""
    accepted, rejected = [], []
    for file in sorted(files, key=lambda file: file["file_id"]):
        is_artists = schema is DATED_ARTISTS
        delimiter = records.infer_delimiter(file["csv_text"]) if is_artists else ","
        for record_no, outcome in records.parse_file(
            file["csv_text"], schema, delimiter
        ):
            outcome = "missing_key" if is_artists and outcome[0] is None else outcome
            (rejected if isinstance(outcome, str) else accepted).append(
                (file, record_no, outcome)
            )
    return accepted, rejected


def _assert_quarantined(quarantine_df, rejected):
    expected = [(file["file_id"], file["file_name"], *rest) for file, *rest in rejected]
    assert_rows_equal(quarantine_df.drop("record"), expected)


def test_track_records_are_cast_and_indexed_or_quarantined(spark, folder, tmp_path):
    accepted, rejected = _expected_records(
        read_rows(folder, "track_files"), TRACK_SOURCE
    )
    assert_rows_equal(
        ingest.read_track_files(spark, folder, str(tmp_path)),
        [
            (file["file_id"], record_no, i, *row)
            for i, (file, record_no, row) in enumerate(accepted)
        ],
    )
    _assert_quarantined(
        OutputFolder(spark, str(tmp_path)).current().read("quarantine"), rejected
    )


def test_delimiter_is_detected_per_artist_file(spark, folder, tmp_path):
    accepted, rejected = _expected_records(
        read_rows(folder, "artist_files"), DATED_ARTISTS
    )
    assert_rows_equal(
        ingest.read_artist_files(spark, folder, str(tmp_path)),
        [(file["file_id"], record_no, *values) for file, record_no, values in accepted],
    )
    _assert_quarantined(
        OutputFolder(spark, str(tmp_path)).current().read("quarantine"), rejected
    )


def test_layout_is_detected_for_every_file(spark, folder):
    layouts = {
        tuple(row[:2]): row
        for row in ingest.detect_file_layouts(spark, folder).collect()
    }
    for table in ("track_files", "artist_files"):
        for file in read_rows(folder, table):
            layout = layouts.pop((table, file["file_id"]))
            delimiter = records.infer_delimiter(file["csv_text"])
            if not (parsed_rows := records.split_file(file["csv_text"], delimiter)):
                assert tuple(layout[2:]) == (None, None, 0, 0, 0)
                continue
            (header, _), *rows = parsed_rows
            n_malformed = sum(
                not is_valid or len(fields) != len(header) for fields, is_valid in rows
            )
            assert tuple(layout[2:]) == (
                delimiter,
                header[0],
                len(header),
                len(rows),
                n_malformed,
            )
    assert not layouts


def test_ingest_stream_deduplicates_files(spark, folder, tmp_path):
    newest_first = sorted(
        read_rows(folder, "track_files"), key=lambda file: -file["file_id"]
    )
    distinct_files = {
        (file["file_name"], file["csv_text"]): file for file in newest_first
    }
    accepted, rejected = _expected_records(distinct_files.values(), TRACK_SOURCE)
    assert_rows_equal(
        streams.stream_track_file_ingest(spark, folder, str(tmp_path)),
        [
            (file["file_name"], record_no, *values)
            for file, record_no, values in accepted
        ],
    )
    _assert_quarantined(
        streams.quarantine(OutputFolder(spark, str(tmp_path))).read(), rejected
    )


def test_daily_counts_use_utc_regardless_of_session_time_zone(spark, folder, settings):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    files = read_rows(folder, "track_files")
    daily_counts = defaultdict(Counter)
    for file in files:
        accepted, rejected = _expected_records([file], TRACK_SOURCE)
        tracks = [dict(zip(TRACK_SOURCE, values)) for _, _, values in accepted]
        years = [
            records.parse_field(track["year"], "bigint")
            for track in tracks
            if track["year"]
        ]
        daily_counts[file["exported_at"].date()].update(
            n_files=1,
            n_accepted=len(accepted),
            n_rejected=len(rejected),
            no_lyrics=sum(track["lyrics"] is None for track in tracks),
            bad_year=sum(year not in range(1973, 2026) for year in years),
        )
    expected = [(day, *counts.values()) for day, counts in daily_counts.items()]
    assert_rows_equal(streams.stream_daily_quality(spark, folder), expected)


def test_artist_upsert_keeps_latest_export(spark, folder):
    latest_by_artist = {}
    for artist in read_rows(folder, "artists"):
        artist.update(
            {
                name: records.parse_field(artist[name], "date")
                for name in ARTIST_DATE_COLUMNS
            }
        )
        latest_by_artist[artist["id_author"]] = (*artist.values(), None)
    accepted, _ = _expected_records(read_rows(folder, "artist_files"), DATED_ARTISTS)
    for file, _, values in sorted(
        accepted, key=lambda record: record[0]["exported_at"]
    ):
        latest_by_artist[values[0]] = (*values, file["file_id"])
    assert_rows_equal(
        streams.stream_artist_upsert(spark, folder), list(latest_by_artist.values())
    )

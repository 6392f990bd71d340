"""Small test catalogues. All names, lyrics and swear words are synthetic."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tunesift.sources import schemas

TABLES = {
    "tracks": schemas.TRACKS,
    "artists": schemas.ARTISTS,
    "track_groups": schemas.TRACK_GROUPS,
    "track_files": schemas.DELIVERIES,
    "artist_files": schemas.DELIVERIES,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Synthetic edge cases and deliberately malformed values.
_NAMES = [
    *["Zox", "zox ", "Luma & Sera", "D\u2019Orz", "d_orz"],
    *["Zox AND Vek", "Sandor", "É", "", None],
]
_TITLES = [
    "Luma",
    "Luma ",
    "Stand by Me",
    "\u201cOro\u201d",
    "a\nb",
    "(Intro)",
    "",
    None,
]
_FULL_TITLES = [
    "Luma by Zox",
    "Luma by Zox (Ft. Vek, D\u2019Orz & Sera)",
    "Stand by Me by Luma & Sera (Ft. Zox) \n",
    "\u201cOro\u201d by Zox, d'orz\n",
    "a\nb by Zox",
    "Luma by Zox\nmore",
    "Luma by Zo\rx (feat. Vek)",
    "Luma by  (Ft. )",
    "Luma (Ft. A) by Zox (Ft. B)",
    "Luma BY Zox",
    " by ",
    "",
    None,
]
_FEATURED_ARTISTS = [
    "Sera, Vek, D\u2019Orz",
    "Zox",
    " Zox ",
    "Luma & Sera",
    "Zox,,Zox",
    "",
    None,
    None,
]
_SWEAR_LISTS = [
    "['zorf', 'Zorf', 'gnuk']",
    """["sbru'", 'zorf gnuk', ]""",
    r"['d\'orz', 'z*rf', 'a\\e', 'water']",
    " [ 'èrg' , 'la la', '', '$$', 'bastardo' ] ",
    "['[a, b]', '-zorf']",
    "['zorf', 'gn",
    "[zorf]",
    "['gnuk' 'vel']",
    r"['tab\t']",
    "['vel'] more",
    "[,]",
    "[]",
    "?",
    None,
]
_LYRICS = [
    "ZORF gnuk, zorfo zorf_ zorf!\n\nla la la la la\r\n",
    "sbru' sbru'sbru'a sbru\u2019a d'orz z*rf zzrf a\\e",
    "ÈRG èrg perg èrǵ a$$b $$ a-zorf -zorf x[a, b]y",
    "zorf gnuk water bastardo   \u200b \x1c\x85 ... 😀😀 𐐀zorf zorf𐐀 жук",
    " \n\u3000\n",
    "",
    None,
]
_YEARS = (
    "2016 2016.0 1972 2026 2001.5 2e3 +1999. 1e30 1e999 201x ? NaN 12d ٢٠٢٠".split()
)
_NUMBERS = [
    0.0,
    -0.0,
    1.0,
    2.0,
    4.0,
    12.0,
    13.0,
    2.5,
    -7.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
_DATES = [
    "1991-02-28",
    "2017-01-01",
    "1991-02-30",
    "1991-2-3",
    " 1991-02-03",
    "unknown",
    None,
]
_REGIONS = ["Lazio", "Veneto", "Sicilia", "Campania", "lazio", "Lazio ", "Molise", None]

_EDGE_CASE_VALUES = {
    "id": ["TR0", "TR0", "TR0", "TR1", "TR2", "TR3", "tr1", "", None],
    "id_artist": [*(f"ART{number}" for number in range(12)), "ART0", "ART0", None],
    "name_artist": _NAMES,
    "primary_artist": _NAMES,
    "title": _TITLES,
    "full_title": _FULL_TITLES,
    "featured_artists": _FEATURED_ARTISTS,
    "language": [
        "it",
        "it",
        "en",
        "pl",
        "co",
        "IT",
        "it ",
        "?it",
        "x?",
        "<NA>",
        "",
        None,
    ],
    "album": ["Oro", "oro", "😀" * 60, "😀" * 61, "～", "", None],
    "swear_it_words": _SWEAR_LISTS,
    "swear_en_words": _SWEAR_LISTS,
    "year": [*_YEARS, " 1990 ", "", None],
    "popularity": ["41", " 7", "3.0", "?41", "5 ", " ", None],
    "album_type": ["1", "2", None],
    "id_album": ["1.5", "2", "3", None],
    "lyrics": _LYRICS,
    "disc_number": [None],
    "zcr": [0.1],
    "modified_popularity": [None, math.nan],
    "day": [*_NUMBERS, 2.0**63, 1e300],
}
_FREQUENT_EDGE_CASE_COLUMNS = ("stats_pageviews", "month")


def random_texts(
    fragments: list[str], count: int = 1500, longest: int = 12
) -> list[str]:
    """Generate ``count`` texts, each a concatenation of up to ``longest`` random fragments."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]


def write_rows(path: Path, columns: schemas.Columns, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_catalogue(data_dir: Path, **tables: list[dict]) -> str:
    """Write all five tables, empty unless provided, and return the directory path."""
    for name, columns in TABLES.items():
        write_rows(data_dir / f"{name}.parquet", columns, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def make_delivery(file_id: int, text: str, day: int = 1, hour: int = 12) -> dict:
    """Build a row for a delivered CSV file with an export timestamp in December 2025."""
    return {
        "file_id": file_id,
        "file_name": f"export-{file_id}.csv",
        "exported_at": datetime(2025, 12, day, hour, tzinfo=UTC),
        "csv_text": text,
    }


def make_edge_case_catalogue(n_tracks: int = 400) -> dict[str, list[dict]]:
    """Generate tables by sampling edge-case values, with row ids beyond the 32-bit range."""
    rng = random.Random(7)

    def sample_value(name: str):
        data_type = schemas.TRACK_SOURCE[name]
        if name in _EDGE_CASE_VALUES:
            return rng.choice(_EDGE_CASE_VALUES[name])
        if data_type == "double":
            use_edge_case = name in _FREQUENT_EDGE_CASE_COLUMNS or rng.random() < 0.15
            return rng.choice(_NUMBERS if use_edge_case else [1.0, 2.0, 4.0])
        choices = {
            "bigint": [0, 1, 2, 3] * 3,
            "boolean": [True, False] * 6,
            "string": ["a", "b "],
        }
        return rng.choice([*choices[data_type], None])

    row_ids = [number * 2**31 for number in rng.sample(range(-50, 5000), n_tracks)]
    tracks = [
        {
            "row_id": row_id,
            **{name: sample_value(name) for name in schemas.TRACK_SOURCE},
        }
        for row_id in row_ids
    ]
    artists = [
        {
            "id_author": f"ART{number}",
            "name": _NAMES[number % len(_NAMES)],
            "region": _REGIONS[number % len(_REGIONS)],
            "birth_date": rng.choice(_DATES),
            "active_start": _DATES[number % len(_DATES)],
            "latitude": rng.choice(_NUMBERS),
        }
        for number in (*range(10), 20, 21)
    ]
    groups = [
        {"row_id": row_id, "cluster_no": rng.choice([-1, 0, 0, 2, 5])}
        for row_id in row_ids[20:]
    ]
    groups += [{"row_id": row_ids[0], "cluster_no": 9}, {"row_id": 1, "cluster_no": 11}]
    return {"tracks": tracks, "artists": artists, "track_groups": groups}

"""Schemas of the catalogue tables, mapping column names to Spark types in storage order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from tunesift.catalogue import ARTIST_DATE_COLUMNS

Columns = Mapping[str, str]

TRACK_SOURCE: Columns = {
    "id": "string",
    "id_artist": "string",
    "name_artist": "string",
    "full_title": "string",
    "title": "string",
    "featured_artists": "string",
    "primary_artist": "string",
    "language": "string",
    "album": "string",
    "stats_pageviews": "double",
    "swear_it": "bigint",
    "swear_en": "bigint",
    "swear_it_words": "string",
    "swear_en_words": "string",
    "year": "string",
    "month": "double",
    "day": "double",
    "n_sentences": "double",
    "n_tokens": "double",
    "tokens_per_sent": "double",
    "char_per_tok": "double",
    "lexical_density": "double",
    "avg_token_per_clause": "double",
    "bpm": "double",
    "centroid": "double",
    "rolloff": "double",
    "flux": "double",
    "rms": "double",
    "zcr": "double",
    "flatness": "double",
    "spectral_complexity": "double",
    "pitch": "double",
    "loudness": "double",
    "album_name": "string",
    "album_release_date": "string",
    "album_type": "string",
    "disc_number": "double",
    "track_number": "double",
    "duration_ms": "double",
    "explicit": "boolean",
    "popularity": "string",
    "album_image": "string",
    "id_album": "string",
    "lyrics": "string",
    "modified_popularity": "double",
}
TRACKS: Columns = {"row_id": "bigint", **TRACK_SOURCE}

ARTISTS: Columns = {
    "id_author": "string",
    "name": "string",
    "gender": "string",
    "birth_date": "string",
    "birth_place": "string",
    "nationality": "string",
    "description": "string",
    "active_start": "string",
    "active_end": "string",
    "province": "string",
    "region": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}
DATED_ARTISTS: Columns = {**ARTISTS, **dict.fromkeys(ARTIST_DATE_COLUMNS, "date")}

TRACK_GROUPS: Columns = {"row_id": "bigint", "cluster_no": "int"}

DELIVERIES: Columns = {
    "file_id": "bigint",
    "file_name": "string",
    "exported_at": "timestamp",
    "csv_text": "string",
}


class SchemaError(ValueError):
    """Raised when an input's columns don't match its declared schema."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def group_columns_by_type(columns: Columns) -> dict[str, list[str]]:
    """Group column names by data type."""
    groups: dict[str, list[str]] = {}
    for name, data_type in columns.items():
        groups.setdefault(data_type, []).append(name)
    return groups


def require_columns(
    actual: Iterable[str], expected: Iterable[str], *, exact: bool = False
) -> None:
    """Raise ``SchemaError`` for missing columns, and for unexpected columns if ``exact`` is set.

    Names are compared case-insensitively, as in Spark.
    """
    actual_names = {name.lower() for name in actual}
    expected_names = {name.lower() for name in expected}
    if missing := sorted(expected_names - actual_names):
        raise SchemaError(f"absent columns: {', '.join(missing)}")
    if exact and (unexpected := sorted(actual_names - expected_names)):
        raise SchemaError(f"undeclared columns: {', '.join(unexpected)}")

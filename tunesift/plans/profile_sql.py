"""DuckDB reference queries for column profiles, previews and distributions."""

from tunesift.catalogue import ARTIST_DATE_COLUMNS
from tunesift.plans.common_sql import WRONG_LANGUAGE, YEAR, date, nan_to_null, union
from tunesift.sources.schemas import ARTISTS, TRACK_SOURCE

COLUMN_PROFILE = union(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type,
           count(*) AS n_rows, count(*) - count(cell) AS n_missing, count(cell) AS n_present,
           count(DISTINCT cell) AS n_distinct
    FROM (SELECT {nan_to_null(name, data_type)} AS cell FROM {table})
    """
    for table, columns in (("tracks", TRACK_SOURCE), ("artists", ARTISTS))
    for name, data_type in columns.items()
)

ARTIST_DATE_SUMMARY = union(f"""
    SELECT '{name}' AS column_name, count(*) - count(parsed) AS n_missing,
           count({name}) - count(parsed) AS n_unreadable,
           min(parsed) AS earliest, max(parsed) AS latest
    FROM (SELECT {name}, {date(name)} AS parsed FROM artists)
    """ for name in ARTIST_DATE_COLUMNS)

TRACKS_PREVIEW = """
SELECT row_number() OVER (ORDER BY row_id)::INT AS place, row_id, id, name_artist, title, year
FROM tracks QUALIFY place <= 5
"""

TOP_TRACKS_BY_PAGEVIEWS = f"""
SELECT row_number() OVER (ORDER BY seen DESC NULLS LAST, row_id)::INT AS place,
       row_id, title, name_artist, seen AS stats_pageviews
FROM (SELECT *, {nan_to_null("stats_pageviews", "double")} AS seen FROM tracks) QUALIFY place <= 10
"""

LANGUAGE_COUNTS = f"""
WITH staged AS (
    SELECT 'stored' AS stage, language FROM tracks
    UNION ALL
    SELECT 'repaired', if({WRONG_LANGUAGE}, 'it', language) FROM tracks
)
SELECT stage,
       row_number() OVER (PARTITION BY stage ORDER BY count(*) DESC, language NULLS LAST)::INT
           AS place,
       language, count(*) AS n_tracks, count(*) / (SELECT count(*) FROM tracks) AS share
FROM staged GROUP BY stage, language
"""

TOP_ALBUMS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, album)::INT AS place, album,
       left(album, 50) AS short_name, count(*) AS n_tracks
FROM tracks WHERE album IS NOT NULL GROUP BY album QUALIFY place <= 20
"""

PAGEVIEWS_HISTOGRAM = """
WITH seen AS (
    SELECT stats_pageviews AS v, max(v) OVER () AS high, high - min(v) OVER () AS span
    FROM tracks WHERE isfinite(stats_pageviews)
),
widths AS (SELECT unnest([1, 2, 5]) * pow(10, range) AS step FROM range(-20, 20)),
fitting AS (SELECT min(step) FROM widths WHERE (SELECT max(span) FROM seen) / step <= 30),
scaled AS (
    SELECT width, floor(v / width) - if(span > 0 AND v = high AND v % width = 0, 1, 0) AS bin
    FROM (SELECT *, if(span = 0, 1, (FROM fitting)) AS width FROM seen)
)
SELECT bin * width AS bin_start, (bin + 1) * width AS bin_end, count(*) AS n_tracks
FROM scaled GROUP BY ALL
"""

TRACKS_PER_YEAR = f"""
SELECT released AS year, count(*) AS n_tracks, released BETWEEN 1973 AND 2025 AS in_range
FROM (SELECT {YEAR} AS released FROM tracks) WHERE released IS NOT NULL GROUP BY released
"""

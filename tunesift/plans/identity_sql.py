"""DuckDB reference queries for the track and artist ID checks."""

from tunesift.plans.common_sql import nan_to_null, union
from tunesift.sources.schemas import TRACK_SOURCE

DUPLICATE_IDS = """
SELECT id, count(*) AS n_rows, count(DISTINCT [name_artist, title]) AS n_songs,
       CASE n_songs WHEN 1 THEN 'identical' WHEN n_rows THEN 'different' ELSE 'mixed' END AS kind,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM tracks WHERE id IS NOT NULL GROUP BY id HAVING n_rows > 1
"""

DUPLICATE_ID_CLASSES = f"SELECT id, n_rows, n_songs, kind FROM ({DUPLICATE_IDS})"

_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT {nan_to_null(name, data_type)}) > 1, '{name}', NULL)"
    for name, data_type in sorted(TRACK_SOURCE.items())
)

DUPLICATE_DIFFERING_COLUMNS = f"""
SELECT id, name_artist, title, count(*) AS n_rows,
       list_filter([{_DIFFERING_COLUMNS}], lambda name: name IS NOT NULL) AS differing_columns
FROM tracks WHERE id IS NOT NULL AND name_artist IS NOT NULL AND title IS NOT NULL
GROUP BY id, name_artist, title HAVING n_rows > 1
"""

DISTINCT_SONGS = """
SELECT row_id, id, name_artist, title, album, stats_pageviews, count(*) OVER song AS n_rows
FROM tracks WINDOW song AS (PARTITION BY id, name_artist, title)
QUALIFY row_id = min(row_id) OVER song
"""

ARTIST_ID_NAME_CONFLICTS = union(f"""
    SELECT '{key}' AS key_column, {key} AS key_value, count(DISTINCT {other}) AS n_counterparts,
           list_sort(list(DISTINCT {other})) AS counterparts, count(*) AS n_tracks
    FROM tracks WHERE id_artist IS NOT NULL AND name_artist IS NOT NULL
    GROUP BY {key} HAVING n_counterparts > 1
    """ for key, other in (("id_artist", "name_artist"), ("name_artist", "id_artist")))

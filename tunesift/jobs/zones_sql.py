"""DuckDB SQL for the exported modelling table."""

from tunesift.catalogue import MODEL_FEATURES
from tunesift.plans.common_sql import number
from tunesift.plans.zones_sql import ARTIST_ZONES, IS_COMPLETE

MODEL_TABLE = f"""
SELECT row_id, {", ".join(MODEL_FEATURES)}, zone
FROM (
    SELECT * REPLACE (
        coalesce({number("year")}, median({number("year")}) OVER ()) AS year,
        explicit::INT AS explicit
    )
    FROM tracks JOIN ({ARTIST_ZONES}) ON id_artist = id_author WHERE {IS_COMPLETE}
)
"""

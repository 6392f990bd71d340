"""DuckDB SQL queries for macro-zones and the modelling table."""

from tunesift.catalogue import MODEL_FEATURES, ZONE_REGIONS
from tunesift.plans.common_sql import literals, nan_to_null, tally
from tunesift.sources.schemas import TRACK_SOURCE

_ZONE_WHEN_CLAUSES = " ".join(
    f"WHEN region IN ({literals(regions)}) THEN '{zone}'"
    for zone, regions in ZONE_REGIONS.items()
)

IS_COMPLETE = " AND ".join(
    f"{nan_to_null(name, TRACK_SOURCE[name])} IS NOT NULL"
    for name in ("id_artist", "name_artist", *MODEL_FEATURES)
)

ARTIST_ZONES = f"""
SELECT id_author, region, CASE {_ZONE_WHEN_CLAUSES} END AS zone FROM artists WHERE region IS NOT NULL
"""

MODEL_ROW_ATTRITION = f"""
WITH outcomes AS (
    SELECT unnest(['incomplete', 'unlisted_artist', 'no_region', 'unmapped_region', 'usable'])
        AS outcome
),
judged AS (
    SELECT row_id, id_artist, CASE
        WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
        WHEN id_author IS NULL THEN 'unlisted_artist'
        WHEN region IS NULL THEN 'no_region'
        WHEN CASE {_ZONE_WHEN_CLAUSES} END IS NULL THEN 'unmapped_region'
        ELSE 'usable' END AS outcome
    FROM tracks LEFT JOIN artists ON id_artist = id_author
)
SELECT outcome, count(row_id) AS n_tracks, count(DISTINCT id_artist) AS n_artists
FROM outcomes LEFT JOIN judged USING (outcome) GROUP BY outcome
"""

CLUSTER_ZONE_REPORT = f"""
WITH used AS (
    SELECT cluster_no, zone
    FROM tracks JOIN track_groups USING (row_id) JOIN ({ARTIST_ZONES}) ON id_artist = id_author
    WHERE zone IS NOT NULL
),
guesses AS (
    SELECT cluster_no, zone AS guess FROM used GROUP BY cluster_no, zone
    QUALIFY row_number() OVER (PARTITION BY cluster_no ORDER BY count(*) DESC, zone) = 1
),
judged AS (SELECT * FROM used JOIN guesses USING (cluster_no)),
scores AS (
    SELECT zone AS label, coalesce(correct / claimed, 0) AS p, correct / n AS r,
           if(correct = 0, 0, 2 * p * r / (p + r)) AS f, n
    FROM (SELECT zone, count(*) AS n, {tally("zone = guess")} AS correct FROM judged GROUP BY zone)
    LEFT JOIN (SELECT guess, count(*) AS claimed FROM judged GROUP BY guess) ON zone = guess
)
SELECT label, p AS precision, r AS recall, f AS f1, n::BIGINT AS support,
       (SELECT avg((zone = guess)::INT) FROM judged) AS accuracy
FROM (
    SELECT * FROM scores
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM scores
    UNION ALL SELECT 'weighted avg', wavg(p, n), wavg(r, n), wavg(f, n), sum(n) FROM scores
) WHERE n > 0
"""

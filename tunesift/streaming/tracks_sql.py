"""DuckDB SQL for the expected output of the track streams once all tracks are processed."""

from tunesift.plans.scoring_sql import CLUSTER_SHAPES
from tunesift.plans.swearing_sql import REBUILT_LISTS

SWEAR_TOTALS = f"""
SELECT id_artist, count(DISTINCT row_id) AS n_tracks,
       count(DISTINCT row_id) FILTER (WHERE recounted > 0) AS swearing_tracks,
       sum(if(lexicon = 'it', recounted, 0))::BIGINT AS swear_it,
       sum(if(lexicon = 'en', recounted, 0))::BIGINT AS swear_en
FROM tracks JOIN ({REBUILT_LISTS}) USING (row_id) WHERE id_artist IS NOT NULL GROUP BY id_artist
"""

CLUSTER_ASSIGNMENTS = f"""
{CLUSTER_SHAPES}
SELECT row_id, nearest.cluster_no AS cluster_no, nearest.distance AS distance
FROM (
    SELECT row_id, (
        SELECT min(struct_pack(distance := list_distance(features, centre), cluster_no)) FROM shapes
    ) AS nearest
    FROM vectors
)
"""

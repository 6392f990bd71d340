"""DuckDB reference queries for the cluster summaries."""

_TRACKS_WITH_CLUSTERS = "tracks JOIN track_groups USING (row_id)"

CLUSTER_SIZES = f"""
SELECT cluster_no, if(cluster_no = -1, 'Noise', 'Cluster ' || cluster_no) AS cluster_name,
       count(*) AS n_tracks, count(*) / sum(count(*)) OVER () AS share,
       count(nullif(cluster_no, -1)) OVER () AS n_clusters
FROM {_TRACKS_WITH_CLUSTERS} GROUP BY cluster_no
"""

TOP_ARTISTS_PER_CLUSTER = f"""
SELECT cluster_no,
       row_number() OVER (PARTITION BY cluster_no ORDER BY count(*) DESC, name_artist)::INT
           AS place,
       name_artist, count(*) AS n_tracks, name_artist || ' (' || count(*) || ')' AS cell
FROM {_TRACKS_WITH_CLUSTERS} WHERE name_artist IS NOT NULL
GROUP BY cluster_no, name_artist QUALIFY place <= 10
"""

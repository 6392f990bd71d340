"""DuckDB reference queries for centroid-based cluster evaluation metrics."""

from tunesift.plans.preparation_sql import TRACK_FEATURE_VECTORS

# Shared CTEs: ``vectors``, ``entries`` (one row per cluster member and vector position) and
# ``shapes`` (one row of statistics per cluster).
CLUSTER_SHAPES = f"""
WITH vectors AS ({TRACK_FEATURE_VECTORS}),
members AS (SELECT * FROM vectors JOIN track_groups USING (row_id) WHERE cluster_no <> -1),
entries AS (
    SELECT cluster_no, generate_subscripts(features, 1) AS slot, unnest(features) AS v FROM members
),
centres AS (
    SELECT cluster_no, list(mean ORDER BY slot) AS centre
    FROM (SELECT cluster_no, slot, avg(v) AS mean FROM entries GROUP BY ALL) GROUP BY cluster_no
),
shapes AS (
    SELECT cluster_no, count(*) AS n_tracks, centre,
           sum(list_distance(features, centre) ** 2) AS sse,
           avg(list_distance(features, centre)) AS scatter
    FROM members JOIN centres USING (cluster_no) GROUP BY cluster_no, centre
)
"""

CLUSTER_CENTRES_SSE = f"""
{CLUSTER_SHAPES}
SELECT cluster_no, n_tracks, centre, sse, sum(sse) OVER () AS total_sse FROM shapes
"""

CLUSTER_VARIANCE_RATIO = f"""
{CLUSTER_SHAPES},
totals AS (
    SELECT coalesce(sum(n_tracks), 0)::BIGINT AS n, count(*) AS k, coalesce(sum(sse), 0) AS inside,
           (SELECT coalesce(sum(squares), 0)
            FROM (SELECT var_pop(v) * count(*) AS squares FROM entries GROUP BY slot)) AS overall
    FROM shapes
)
SELECT n AS n_tracks, k AS n_clusters, inside AS within_ss, overall - inside AS between_ss,
       CASE WHEN k < 2 OR k = n THEN NULL
            WHEN inside < 1e-20 THEN 1
            ELSE between_ss / (k - 1) / (inside / (n - k)) END AS variance_ratio
FROM totals
"""

CLUSTER_DAVIES_BOULDIN = f"""
{CLUSTER_SHAPES},
rated AS (
    SELECT cluster_no, scatter, (
        SELECT max(coalesce(
            (own.scatter + other.scatter) / nullif(list_distance(own.centre, other.centre), 0), 0
        ))
        FROM shapes AS other WHERE other.cluster_no <> own.cluster_no
    ) AS worst_ratio
    FROM shapes AS own
)
SELECT *, avg(worst_ratio) OVER () AS davies_bouldin FROM rated
"""

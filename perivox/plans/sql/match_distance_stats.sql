-- uses: point_matches
SELECT
    box_id,
    count(*) AS n_points,
    count(*) FILTER (level2_id IS NULL) AS n_unmatched,
    count(*) FILTER (distance_to_level2 > 5000) AS n_far,
    avg(distance_to_level2) AS mean_nm,
    quantile_cont(distance_to_level2, 0.5) AS median_nm,
    quantile_cont(distance_to_level2, 0.95) AS p95_nm,
    max(distance_to_level2) AS max_nm
FROM point_matches
GROUP BY box_id

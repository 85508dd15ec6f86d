-- uses: perivascular_distance
WITH shells AS (
    SELECT
        box_id, (floor(distance_nm / 2000) * 2000)::BIGINT AS from_nm, pred_label,
        count(*) AS n_nodes, count(DISTINCT root_id) AS n_roots
    FROM perivascular_distance
    WHERE distance_nm IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_nodes / sum(n_nodes) OVER (PARTITION BY box_id, from_nm) AS share_of_shell FROM shells

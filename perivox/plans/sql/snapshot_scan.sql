-- uses: current_nodes
SELECT
    root_id,
    coalesce(n_points, 0) AS n_points,
    coalesce(n_nodes, 0) AS n_nodes,
    coalesce(size_nm3, 0)::BIGINT AS size_nm3,
    CASE
        WHEN n_nodes IS NULL THEN 'points_only' WHEN n_points IS NULL THEN 'nodes_only' ELSE 'both'
    END AS coverage
FROM (SELECT root_id, count(*) AS n_points FROM embedding_points WHERE version = 943 GROUP BY ALL)
FULL JOIN (
    SELECT root_id, count(*) AS n_nodes, sum(size_nm3) AS size_nm3 FROM current_nodes GROUP BY ALL
) USING (root_id)

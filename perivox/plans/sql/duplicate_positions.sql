-- uses: embedded_points
SELECT
    min(point_id) AS first_point_id, root_id, x, y, z,
    count(*) AS n_points, count(DISTINCT embedding) AS n_embeddings
FROM embedded_points
WHERE is_located
GROUP BY ALL
HAVING count(*) > 1

-- uses: located_points, located_nodes
WITH pairs AS (
    SELECT
        point_id, root_id, level2_id,
        sqrt((p.x - n.x) ^ 2 + (p.y - n.y) ^ 2 + (p.z - n.z) ^ 2) AS distance_nm
    FROM located_points p JOIN located_nodes n USING (root_id)
)
SELECT
    point_id,
    (row_number() OVER (PARTITION BY point_id ORDER BY distance_nm, level2_id))::INTEGER
        AS neighbour_no,
    root_id, level2_id, distance_nm
FROM pairs
QUALIFY neighbour_no <= 3

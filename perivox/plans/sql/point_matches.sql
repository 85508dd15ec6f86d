-- uses: points_in_box, nodes_in_box
SELECT
    p.* EXCLUDE (embedding),
    level2_id,
    sqrt((p.x - n.x) ^ 2 + (p.y - n.y) ^ 2 + (p.z - n.z) ^ 2) AS distance_to_level2
FROM points_in_box p LEFT JOIN nodes_in_box n USING (box_id, root_id)
QUALIFY row_number() OVER (PARTITION BY box_id, point_id ORDER BY distance_to_level2, level2_id) = 1

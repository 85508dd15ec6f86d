-- uses: snapped_boxes, target_pairs, embedded_points
SELECT box_id, point_id, root_id, x, y, z, embedding
FROM snapped_boxes JOIN target_pairs USING (box_id) JOIN embedded_points USING (root_id)
WHERE x >= x_min AND x < x_max AND y >= y_min AND y < y_max AND z >= z_min AND z < z_max

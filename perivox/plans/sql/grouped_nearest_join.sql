-- uses: located_points, k_nearest_nodes
SELECT p.point_id, p.root_id, level2_id, distance_nm AS distance_to_level2
FROM located_points p LEFT JOIN k_nearest_nodes k ON k.point_id = p.point_id AND neighbour_no = 1

-- uses: snapped_boxes, target_pairs, located_nodes, found_roots
SELECT box_id, n.*, f.root_id IS NOT NULL AS root_found
FROM snapped_boxes JOIN target_pairs USING (box_id) JOIN located_nodes n USING (root_id)
LEFT JOIN found_roots f USING (box_id, root_id)
WHERE x >= x_min AND x < x_max AND y >= y_min AND y < y_max AND z >= z_min AND z < z_max

-- uses: node_version_merge, snapped_boxes, target_pairs
SELECT
    box_id,
    count(DISTINCT level2_id) FILTER (change_kind = 'added') AS n_added,
    count(DISTINCT level2_id) FILTER (change_kind = 'removed') AS n_removed,
    count(DISTINCT level2_id) FILTER (change_kind = 'changed') AS n_changed
FROM node_version_merge
JOIN level2_nodes USING (level2_id)
JOIN target_pairs USING (root_id)
JOIN snapped_boxes USING (box_id)
WHERE version IN (943, 1078)
    AND x >= x_min AND x < x_max AND y >= y_min AND y < y_max AND z >= z_min AND z < z_max
GROUP BY box_id

-- uses: snapped_boxes, located_nodes, target_pairs
SELECT
    b.box_id, n.root_id, count(*) AS n_nodes, coalesce(sum(size_nm3), 0)::BIGINT AS size_nm3,
    t.root_id IS NOT NULL AS is_listed
FROM snapped_boxes b
JOIN located_nodes n
    ON x >= x_min AND x < x_max AND y >= y_min AND y < y_max AND z >= z_min AND z < z_max
LEFT JOIN target_pairs t ON t.box_id = b.box_id AND t.root_id = n.root_id
GROUP BY ALL

-- uses: labelled_nodes
SELECT
    n.box_id, n.level2_id, n.root_id, n.pred_label,
    w.level2_id AS nearest_level2_id,
    w.root_id AS nearest_root_id,
    sqrt((n.x - w.x) ^ 2 + (n.y - w.y) ^ 2 + (n.z - w.z) ^ 2) AS distance_nm
FROM labelled_nodes n
LEFT JOIN labelled_nodes w
    ON w.box_id = n.box_id AND w.root_id <> n.root_id AND w.pred_label = 'perivascular'
WHERE n.pred_label <> 'perivascular'
QUALIFY row_number() OVER (PARTITION BY n.box_id, n.level2_id ORDER BY distance_nm, w.level2_id) = 1

-- uses: labelled_nodes
SELECT
    level2_id, root_id, box_id AS source_box_id, n_points, COLUMNS('_posterior'), pred_label,
    count(*) OVER node AS n_boxes,
    count(DISTINCT pred_label) OVER node > 1 AS has_conflict
FROM labelled_nodes
WINDOW node AS (PARTITION BY level2_id)
QUALIFY row_number() OVER (PARTITION BY level2_id ORDER BY coalesce(n_points, 0) DESC, box_id) = 1

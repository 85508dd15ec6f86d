-- uses: volume_node_labels, snapped_boxes
WITH featured AS (
    SELECT
        level2_id, root_id, pred_label,
        [ln(size_nm3), ln(area_nm2), axon_posterior, dendrite_posterior, glia_posterior,
            perivascular_posterior, soma_posterior, thick_myelin_posterior] AS features,
        EXISTS (
            FROM snapped_boxes
            WHERE x >= x_min AND x < x_max AND y >= y_min AND y < y_max AND z >= z_min AND z < z_max
        ) AS is_inside
    FROM volume_node_labels
    WHERE pred_label IS NOT NULL AND size_nm3 > 0 AND area_nm2 > 0
)
SELECT
    s.level2_id, s.root_id, s.pred_label, c.level2_id AS control_level2_id,
    c.pred_label AS control_label, list_distance(s.features, c.features) AS distance
FROM featured s LEFT JOIN featured c ON NOT c.is_inside
WHERE s.is_inside
QUALIFY row_number() OVER (PARTITION BY s.level2_id ORDER BY distance, c.level2_id) = 1

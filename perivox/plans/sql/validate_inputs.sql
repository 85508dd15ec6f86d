-- uses: snapped_boxes, checked_points, current_nodes, located_nodes
WITH sound_boxes AS (SELECT * FROM boxes SEMI JOIN snapped_boxes USING (box_id)),
points AS (SELECT * FROM checked_points WHERE version = 943)
SELECT
    'box_bad_bounds' AS check_name,
    count(*) AS n_checked,
    count(*) - (SELECT count(*) FROM sound_boxes) AS n_failed
FROM boxes
UNION ALL
SELECT
    'box_inverted', (SELECT count(*) FROM boxes),
    count(*) FILTER (x_min >= x_max OR y_min >= y_max OR z_min >= z_max)
FROM sound_boxes
UNION ALL
SELECT 'target_null_id', count(*), count(*) FILTER (root_id IS NULL OR box_id IS NULL)
FROM box_targets
UNION ALL
SELECT 'target_unknown_box', count(*), count(t.box_id) - count(b.box_id)
FROM box_targets t LEFT JOIN boxes b USING (box_id)
UNION ALL
SELECT
    'target_repeated', (SELECT count(*) FROM box_targets),
    count(*) - count(DISTINCT (box_id, root_id))
FROM box_targets WHERE root_id IS NOT NULL AND box_id IS NOT NULL
UNION ALL
SELECT 'point_bad_position', count(*), count(*) FILTER (NOT is_located) FROM points
UNION ALL
SELECT 'point_bad_embedding', count(*), count(*) FILTER (NOT is_embedded) FROM points
UNION ALL
SELECT 'node_repeated', count(*), count(*) - count(DISTINCT level2_id)
FROM level2_nodes WHERE version = 1078
UNION ALL
SELECT 'node_bad_position', count(*), count(*) - (SELECT count(*) FROM located_nodes)
FROM current_nodes
UNION ALL
SELECT 'node_missing_measure', count(*), count(*) FILTER (size_nm3 IS NULL OR area_nm2 IS NULL)
FROM current_nodes
UNION ALL
SELECT 'node_missing_ancestor', count(*), count(*) FILTER (level4_id IS NULL OR level6_id IS NULL)
FROM current_nodes LEFT JOIN node_ancestors USING (level2_id)

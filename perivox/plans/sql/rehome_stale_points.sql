-- uses: located_points, located_nodes, resolve_root_lineage
WITH candidates AS (
    SELECT * FROM resolve_root_lineage JOIN located_nodes ON root_id = current_root_id
)
SELECT
    point_id, p.root_id AS old_root_id, current_root_id, level2_id,
    sqrt((p.x - n.x) ^ 2 + (p.y - n.y) ^ 2 + (p.z - n.z) ^ 2) AS distance_nm
FROM located_points p LEFT JOIN candidates n ON n.old_root_id = p.root_id
WHERE p.root_id IN (SELECT old_root_id FROM root_edits)
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance_nm, level2_id) = 1

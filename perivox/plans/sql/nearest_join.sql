-- uses: located_points, located_nodes
WITH best AS (
    SELECT
        point_id,
        min({
            'distance': sqrt((p.x - n.x) ^ 2 + (p.y - n.y) ^ 2 + (p.z - n.z) ^ 2), 'id': level2_id
        }) AS node
    FROM located_points p, located_nodes n
    GROUP BY point_id
)
SELECT
    point_id, p.root_id, level2_id, n.root_id AS node_root_id, node.distance AS distance_nm,
    p.root_id = n.root_id AS same_root
FROM located_points p
LEFT JOIN best USING (point_id)
LEFT JOIN located_nodes n ON level2_id = node.id

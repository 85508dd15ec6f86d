-- uses: current_nodes
SELECT level2_id, root_id, level4_id, level6_id
FROM current_nodes LEFT JOIN node_ancestors USING (level2_id)

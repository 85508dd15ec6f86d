-- uses: hierarchy_rollup
SELECT box_id, level, node_id, COLUMNS('n_level2_') FROM hierarchy_rollup

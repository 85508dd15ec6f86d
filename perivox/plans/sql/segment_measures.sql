-- uses: hierarchy_rollup
SELECT box_id, level, node_id, size_nm3, area_nm2 FROM hierarchy_rollup

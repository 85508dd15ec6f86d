-- uses: attach_hierarchy
SELECT box_id, level2_id, COLUMNS('^is_') FROM attach_hierarchy

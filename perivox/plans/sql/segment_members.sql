-- uses: ancestor_lookup
SELECT 'root' AS level, root_id AS node_id, level2_id FROM ancestor_lookup
UNION ALL
SELECT 'level6', level6_id, level2_id FROM ancestor_lookup WHERE level6_id IS NOT NULL
UNION ALL
SELECT 'level4', level4_id, level2_id FROM ancestor_lookup WHERE level4_id IS NOT NULL

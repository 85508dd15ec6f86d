-- uses: ancestor_lookup, segment_members
SELECT
    level, node_id, count(*) AS n_nodes,
    count(DISTINCT root_id) AS n_roots, count(DISTINCT level6_id) AS n_level6
FROM segment_members JOIN ancestor_lookup USING (level2_id)
WHERE level <> 'root'
GROUP BY ALL
HAVING n_roots > 1 OR n_level6 > 1

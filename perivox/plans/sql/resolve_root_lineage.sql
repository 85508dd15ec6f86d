WITH RECURSIVE paths (origin, reached, n_edits) AS (
    SELECT old_root_id, new_root_id, 1 FROM root_edits
    UNION
    SELECT origin, new_root_id, n_edits + 1
    FROM paths JOIN root_edits ON old_root_id = reached
    WHERE n_edits < (SELECT count(*) FROM root_edits)
)
SELECT origin AS old_root_id, reached AS current_root_id, min(n_edits) AS n_edits
FROM paths
WHERE reached NOT IN (SELECT old_root_id FROM root_edits)
GROUP BY ALL

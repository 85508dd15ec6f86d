-- uses: target_pairs, resolve_root_lineage
SELECT
    box_id,
    coalesce(current_root_id, t.root_id) AS root_id,
    CASE
        WHEN bool_or(t.root_id NOT IN (SELECT old_root_id FROM root_edits)) THEN 'current'
        WHEN count(current_root_id) > 0 THEN 'added'
        ELSE 'unresolved'
    END AS status,
    count(current_root_id) AS n_replaced
FROM target_pairs t LEFT JOIN resolve_root_lineage ON old_root_id = t.root_id
GROUP BY 1, 2

-- uses: labelled_nodes, segment_members, label_summary
WITH offers AS (
    SELECT box_id, level2_id, 'level2' AS level, pred_label AS label FROM labelled_nodes
    UNION ALL
    SELECT box_id, level2_id, level, label
    FROM segment_members JOIN label_summary USING (level, node_id)
)
SELECT box_id, level2_id, root_id, label AS filled_label, level AS label_source
FROM labelled_nodes
LEFT JOIN (SELECT * FROM offers WHERE label IS NOT NULL) USING (box_id, level2_id)
QUALIFY row_number() OVER (
    PARTITION BY box_id, level2_id
    ORDER BY list_position(['level2', 'level4', 'level6', 'root'], level)
) = 1

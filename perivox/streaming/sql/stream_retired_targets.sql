-- uses: target_pairs
SELECT
    box_id, root_id, min(edited_at) AS retired_at,
    list(DISTINCT new_root_id ORDER BY new_root_id) AS successors
FROM target_pairs JOIN root_edits ON old_root_id = root_id
GROUP BY ALL

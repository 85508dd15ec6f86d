-- uses: labelled_nodes
WITH first_targets AS (
    SELECT * FROM box_targets WHERE box_id = (SELECT min(box_id) FROM boxes)
    ORDER BY line_no LIMIT 50
)
SELECT * FROM labelled_nodes SEMI JOIN first_targets USING (box_id, root_id)

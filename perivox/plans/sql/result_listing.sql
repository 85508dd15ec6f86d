-- uses: points_in_box, found_nodes
-- The job's result also has `n_bytes`.
WITH lines AS (
    SELECT box_id, 'point' AS kind FROM points_in_box
    UNION ALL
    SELECT box_id, 'level2' FROM found_nodes
)
SELECT
    box_id || '_' || kind || '_features.csv' AS file_name,
    box_id, box_name, kind, count(*) AS n_rows
FROM lines JOIN boxes USING (box_id)
GROUP BY ALL

-- uses: load_box_files
WITH latest AS (
    SELECT l.* EXCLUDE (file_path, line_no)
    FROM load_box_files l JOIN inbox_files USING (file_path)
    QUALIFY row_number() OVER (
        PARTITION BY box_id ORDER BY modified_at DESC, file_path DESC, line_no DESC
    ) = 1
), differing AS (SELECT * FROM latest EXCEPT SELECT * FROM boxes)
SELECT *, if(box_id IN (SELECT box_id FROM boxes), 'updated', 'inserted') AS action FROM differing
UNION ALL
SELECT *, 'unchanged' FROM boxes ANTI JOIN differing USING (box_id)

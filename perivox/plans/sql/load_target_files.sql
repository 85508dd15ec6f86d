-- uses: checked_lines
SELECT
    file_path, line_no, reason IS NULL AS accepted,
    if(accepted, integers[1], NULL) AS root_id,
    if(accepted, integers[2], NULL) AS box_id,
    if(accepted, NULL, line) AS rejected_line
FROM checked_lines
WHERE folder = 'targets/'

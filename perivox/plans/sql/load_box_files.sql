-- uses: checked_lines
SELECT
    file_path, line_no, integers[1] AS box_id, nullif(fields[2], '') AS box_name,
    decimals[3] AS x_min, decimals[4] AS y_min, decimals[5] AS z_min,
    decimals[6] AS x_max, decimals[7] AS y_max, decimals[8] AS z_max
FROM checked_lines
WHERE folder = 'box_params/' AND reason IS NULL

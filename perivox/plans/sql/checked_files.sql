WITH kinds (folder, header) AS (
    VALUES
        ('box_params/', 'box_id,box_name,x_min,y_min,z_min,x_max,y_max,z_max'),
        ('targets/', 'root_id,box_id'),
        ('embeddings/', 'root_id,x,y,z,' || array_to_string(range(64), ','))
)
SELECT
    *,
    string_split(replace(file_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
    CASE
        WHEN folder IS NULL THEN 'ignored'
        WHEN file_text IS NULL THEN 'unreadable'
        WHEN lines[1] = header THEN 'loaded'
        ELSE 'bad_header'
    END AS status
FROM inbox_files LEFT JOIN kinds ON starts_with(file_path, folder)

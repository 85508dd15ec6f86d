-- uses: checked_files, checked_lines
SELECT
    file_path, status, strlen(file_text) AS n_bytes,
    count(line_no) - count(reason) AS n_accepted, count(reason) AS n_rejected
FROM checked_files LEFT JOIN checked_lines USING (file_path)
GROUP BY ALL

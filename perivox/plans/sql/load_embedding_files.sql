-- uses: checked_lines
SELECT
    file_path, line_no, integers[1] AS root_id,
    decimals[2] AS x, decimals[3] AS y, decimals[4] AS z, floats AS embedding
FROM checked_lines
WHERE folder = 'embeddings/' AND reason IS NULL

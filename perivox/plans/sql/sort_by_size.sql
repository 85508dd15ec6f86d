-- uses: label_summary
SELECT
    box_id, level, node_id, label, size_nm3,
    row_number() OVER by_size AS size_rank,
    sum(size_nm3) OVER by_size / nullif(sum(size_nm3) OVER (PARTITION BY box_id, level), 0)
        AS cumulative_share
FROM label_summary
WINDOW by_size AS (PARTITION BY box_id, level ORDER BY size_nm3 DESC, node_id)

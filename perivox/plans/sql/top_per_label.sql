-- uses: label_summary
SELECT
    box_id, level, node_id, label,
    (row_number() OVER (
        PARTITION BY box_id, label
        ORDER BY list_position(['root', 'level6', 'level4'], level), size_nm3 DESC, node_id
    ))::INTEGER AS list_rank,
    size_nm3, area_nm2, n_points, n_level2
FROM label_summary
WHERE label IS NOT NULL
QUALIFY list_rank <= 10000

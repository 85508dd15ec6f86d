-- uses: nodes_in_box, points_in_box
SELECT *
FROM (
    SELECT
        box_id, root_id, coalesce(sum(size_nm3), 0)::BIGINT AS approx_size_in_box,
        count(*) AS n_level2_ids
    FROM nodes_in_box
    GROUP BY ALL
)
JOIN (SELECT box_id, root_id, count(*) AS n_points FROM points_in_box GROUP BY ALL)
    USING (box_id, root_id)

-- uses: kept_points
SELECT level2_id, box_id, root_id, count(*) AS n_points FROM kept_points GROUP BY ALL

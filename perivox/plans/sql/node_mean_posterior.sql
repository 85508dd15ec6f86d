-- uses: kept_predictions
SELECT level2_id, box_id, root_id, count(*) AS n_points, avg(COLUMNS('_posterior'))
FROM kept_predictions
GROUP BY ALL

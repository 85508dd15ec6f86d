-- uses: kept_points, predict_posteriors
SELECT level2_id, box_id, root_id, point_id, COLUMNS('_posterior')
FROM kept_points JOIN predict_posteriors USING (point_id, root_id)

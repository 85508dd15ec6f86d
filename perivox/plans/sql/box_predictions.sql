-- uses: points_in_box, predict_posteriors
SELECT box_id, point_id, root_id, COLUMNS('_posterior'), pred_label
FROM points_in_box JOIN predict_posteriors USING (point_id, root_id)

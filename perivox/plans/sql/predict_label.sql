-- uses: predict_posteriors
SELECT point_id, root_id, pred_label FROM predict_posteriors

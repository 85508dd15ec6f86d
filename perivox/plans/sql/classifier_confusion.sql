-- uses: hand_labelled_points, model_predictions
SELECT
    model_name, hand_label, pred_label, count(*) AS n_points,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, hand_label) AS share_of_hand_label,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, pred_label) AS share_of_pred_label
FROM hand_labelled_points JOIN model_predictions USING (point_id)
WHERE model_name IN ('base', 'revised')
GROUP BY model_name, hand_label, pred_label

-- uses: embedded_points, model_predictions
SELECT point_id, root_id, p.* EXCLUDE (point_id, model_name)
FROM embedded_points JOIN model_predictions p USING (point_id)
WHERE model_name = 'layered'

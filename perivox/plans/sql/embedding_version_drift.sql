-- uses: checked_points, model_predictions
WITH kept AS (
    SELECT version, root_id, x, y, z, embedding::DOUBLE[] AS embedding, pred_label
    FROM checked_points JOIN model_predictions USING (point_id)
    WHERE is_located AND model_name = 'base'
    QUALIFY row_number() OVER (PARTITION BY version, root_id, x, y, z ORDER BY point_id) = 1
)
SELECT
    root_id,
    count(*) AS n_pairs,
    avg(list_distance(o.embedding, n.embedding)) AS mean_shift,
    max(list_distance(o.embedding, n.embedding)) AS max_shift,
    count(*) FILTER (o.pred_label <> n.pred_label) AS n_label_changes
FROM kept o JOIN kept n USING (root_id, x, y, z)
WHERE o.version = 943 AND n.version = 1078
GROUP BY root_id

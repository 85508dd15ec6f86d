-- uses: checked_points
WITH units AS (
    SELECT
        point_id,
        model_name,
        list(greatest(0, bias + list_dot_product(weights, embedding::DOUBLE[])) ORDER BY unit_idx)
            AS inputs
    FROM checked_points, hidden_units
    WHERE is_embedded
    GROUP BY ALL
)
SELECT
    point_id, model_name, class_idx, label,
    intercept + list_dot_product(weights, coalesce(inputs, embedding::DOUBLE[])) AS score
FROM (SELECT * FROM checked_points, classifiers WHERE is_embedded)
LEFT JOIN units USING (point_id, model_name)

-- uses: located_nodes, grouped_nearest_join, predict_posteriors
WITH means AS (
    SELECT level2_id, count(*) AS n_points, avg(COLUMNS('_posterior'))
    FROM grouped_nearest_join JOIN predict_posteriors USING (point_id)
    WHERE distance_to_level2 <= 5000
    GROUP BY level2_id
)
SELECT
    *,
    (
        SELECT label FROM classifiers
        WHERE model_name = 'base' AND axon_posterior IS NOT NULL
        ORDER BY CASE label
            WHEN 'axon' THEN axon_posterior
            WHEN 'dendrite' THEN dendrite_posterior
            WHEN 'glia' THEN glia_posterior
            WHEN 'perivascular' THEN perivascular_posterior
            WHEN 'soma' THEN soma_posterior
            WHEN 'thick/myelin' THEN thick_myelin_posterior
        END DESC, class_idx
        LIMIT 1
    ) AS pred_label
FROM located_nodes LEFT JOIN means USING (level2_id)

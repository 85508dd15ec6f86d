-- uses: labelled_nodes, kept_points, model_predictions
WITH means AS (
    SELECT box_id, level2_id, count(*) AS n_points, avg(COLUMNS('_posterior'))
    FROM kept_points JOIN model_predictions USING (point_id)
    WHERE model_name = 'revised'
    GROUP BY ALL
), relabelled AS (
    SELECT
        *,
        (
            SELECT label FROM classifiers
            WHERE model_name = 'revised' AND axon_posterior IS NOT NULL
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
    FROM means
)
SELECT
    box_id,
    level2_id,
    root_id,
    r.* EXCLUDE (box_id, level2_id),
    n.pred_label AS previous_label,
    n.pred_label IS DISTINCT FROM r.pred_label AS changed
FROM labelled_nodes n LEFT JOIN relabelled r USING (box_id, level2_id)

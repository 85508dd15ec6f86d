-- uses: scored_points, labelled_nodes
WITH thresholds AS (SELECT unnest([1000, 2500, 5000, 10000, 20000]) AS threshold_nm),
means AS (
    SELECT box_id, threshold_nm, level2_id, count(*) AS n_kept, avg(COLUMNS('_posterior'))
    FROM scored_points JOIN thresholds ON distance_to_level2 <= threshold_nm
    GROUP BY ALL
), relabelled AS (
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
        ) AS label
    FROM means
)
SELECT
    box_id, threshold_nm, coalesce(sum(n_kept), 0)::BIGINT AS n_kept, count(label) AS n_labelled,
    count(*) FILTER (label <> pred_label) AS n_changed
FROM (SELECT DISTINCT box_id, threshold_nm FROM scored_points, thresholds)
LEFT JOIN relabelled USING (box_id, threshold_nm)
LEFT JOIN labelled_nodes USING (box_id, level2_id)
GROUP BY ALL

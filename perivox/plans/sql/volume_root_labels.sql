-- uses: volume_node_labels
WITH roots AS (
    SELECT
        root_id, count(*) AS n_level2, count(pred_label) AS n_labelled,
        coalesce(sum(size_nm3), 0)::BIGINT AS size_nm3,
        coalesce(sum(area_nm2), 0)::BIGINT AS area_nm2,
        coalesce(sum(n_points), 0)::BIGINT AS n_points,
        avg(COLUMNS('_posterior')),
        list_distance([min(x), min(y), min(z)], [max(x), max(y), max(z)]) AS extent_nm
    FROM volume_node_labels
    GROUP BY root_id
)
SELECT
    * EXCLUDE (extent_nm),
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
    ) AS label,
    extent_nm
FROM roots

-- uses: hierarchy_rollup
-- The job's result also has the column `random`.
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
FROM hierarchy_rollup

-- uses: class_scores
WITH odds AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY point_id, model_name)) AS odds
    FROM class_scores
)
SELECT
    point_id,
    model_name,
    first(label ORDER BY score DESC, class_idx) AS pred_label,
    sum(odds) FILTER (label = 'axon') / sum(odds) AS axon_posterior,
    sum(odds) FILTER (label = 'dendrite') / sum(odds) AS dendrite_posterior,
    sum(odds) FILTER (label = 'glia') / sum(odds) AS glia_posterior,
    sum(odds) FILTER (label = 'perivascular') / sum(odds) AS perivascular_posterior,
    sum(odds) FILTER (label = 'soma') / sum(odds) AS soma_posterior,
    sum(odds) FILTER (label = 'thick/myelin') / sum(odds) AS thick_myelin_posterior
FROM odds
GROUP BY point_id, model_name

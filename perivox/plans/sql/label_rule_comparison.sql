-- uses: labelled_nodes
WITH classes AS (
    SELECT
        box_id, root_id, label, class_idx,
        avg(posterior) AS mean,
        sum(posterior * n_points) / sum(n_points) AS weighted_mean,
        count(*) FILTER (pred_label = label) AS votes
    FROM (UNPIVOT labelled_nodes ON COLUMNS('_posterior') INTO NAME heading VALUE posterior)
    JOIN classifiers ON heading = replace(label, '/', '_') || '_posterior'
    WHERE model_name = 'base'
    GROUP BY ALL
), winners AS (
    SELECT
        box_id, root_id, sum(votes)::BIGINT AS n_labelled,
        first(label ORDER BY mean DESC, class_idx) AS label,
        first(label ORDER BY weighted_mean DESC, class_idx) AS weighted_label,
        first(label ORDER BY votes DESC, class_idx) AS vote_label
    FROM classes
    GROUP BY box_id, root_id
)
SELECT *, label = weighted_label AND label = vote_label AS all_agree FROM winners

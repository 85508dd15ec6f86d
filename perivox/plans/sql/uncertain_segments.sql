-- uses: label_summary
WITH classes AS (
    SELECT
        box_id, node_id, size_nm3,
        list(c.label ORDER BY posterior DESC, class_idx) AS labels,
        list(posterior ORDER BY posterior DESC) AS posteriors
    FROM (UNPIVOT label_summary ON COLUMNS('_posterior') INTO NAME heading VALUE posterior)
    JOIN classifiers c ON heading = replace(c.label, '/', '_') || '_posterior'
    WHERE level = 'level6' AND model_name = 'base'
    GROUP BY ALL
)
SELECT
    box_id,
    node_id,
    (row_number() OVER (
        PARTITION BY box_id ORDER BY posteriors[1] - posteriors[2], node_id
    ))::INTEGER AS review_rank,
    labels[1] AS label,
    labels[2] AS runner_up,
    posteriors[1] - posteriors[2] AS margin,
    size_nm3
FROM classes
QUALIFY review_rank <= 200

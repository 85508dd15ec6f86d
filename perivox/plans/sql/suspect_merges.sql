-- uses: volume_node_labels
WITH kinds AS (
    SELECT *, if(pred_label IN ('glia', 'perivascular'), 'non_neuronal', 'neuronal') AS kind
    FROM volume_node_labels
    WHERE pred_label IS NOT NULL
), roots AS (
    SELECT
        root_id,
        count(*) FILTER (kind = 'neuronal') AS n_neuronal,
        count(*) FILTER (kind = 'non_neuronal') AS n_non_neuronal,
        if(n_neuronal < n_non_neuronal, 'neuronal', 'non_neuronal') AS minority,
        least(n_neuronal, n_non_neuronal) / count(*) AS minority_share
    FROM kinds
    GROUP BY root_id
)
SELECT r.*, first(level2_id ORDER BY size_nm3 DESC NULLS LAST, level2_id) AS inspect_level2_id
FROM roots r JOIN kinds k ON k.root_id = r.root_id AND kind = minority
WHERE n_neuronal >= 3 AND n_non_neuronal >= 3
GROUP BY ALL

-- uses: labelled_nodes
WITH classes AS (
    SELECT
        box_id, coalesce(pred_label, 'unlabelled') AS label,
        count(*) AS n_nodes, count(DISTINCT root_id) AS n_roots,
        coalesce(sum(size_nm3), 0)::BIGINT AS size_nm3,
        coalesce(sum(area_nm2), 0)::BIGINT AS area_nm2
    FROM labelled_nodes
    GROUP BY ALL
)
SELECT *, size_nm3 / nullif(sum(size_nm3) OVER (PARTITION BY box_id), 0) AS size_share FROM classes

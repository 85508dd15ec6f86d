-- uses: labelled_nodes
WITH best AS (
    SELECT box_name, pred_label AS label, root_id, size_nm3
    FROM labelled_nodes JOIN boxes USING (box_id)
    WHERE pred_label IS NOT NULL AND box_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY box_name, level2_id ORDER BY n_points DESC, box_id) = 1
), classes AS (
    SELECT
        box_name, label, count(*) AS n_nodes, count(DISTINCT root_id) AS n_roots,
        coalesce(sum(size_nm3), 0)::BIGINT AS size_nm3
    FROM best
    GROUP BY ALL
)
SELECT *, size_nm3 / nullif(sum(size_nm3) OVER (PARTITION BY box_name), 0) AS size_share
FROM classes

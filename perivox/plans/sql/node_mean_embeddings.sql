-- uses: labelled_nodes, kept_points
WITH cells AS (
    SELECT box_id, level2_id, unnest(range(64)) AS place, unnest(embedding)::DOUBLE AS value
    FROM kept_points JOIN embedding_points USING (point_id)
), means AS (
    SELECT box_id, level2_id, place, avg(value) AS mean FROM cells GROUP BY ALL
)
SELECT
    box_id, level2_id, root_id, size_nm3, area_nm2, n_points, pred_label,
    list(mean ORDER BY place) AS mean_embedding
FROM labelled_nodes JOIN means USING (box_id, level2_id)
GROUP BY ALL

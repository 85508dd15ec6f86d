-- uses: located_nodes, volume_root_labels
WITH pairs AS (
    SELECT
        a.root_id AS root_a, b.root_id AS root_b,
        sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) AS distance
    FROM located_nodes a JOIN located_nodes b ON a.root_id < b.root_id
)
SELECT
    root_a, root_b, a.label AS label_a, b.label AS label_b,
    count(*) AS n_contacts, min(distance) AS min_distance_nm
FROM pairs
JOIN volume_root_labels a ON a.root_id = root_a
JOIN volume_root_labels b ON b.root_id = root_b
WHERE distance <= 2000
GROUP BY ALL

-- uses: hand_labelled_points, embedded_points
WITH cells AS (
    SELECT hand_label, unnest(range(64)) AS place, unnest(embedding)::DOUBLE AS value
    FROM hand_labelled_points
), means AS (
    SELECT hand_label, list(mean ORDER BY place) AS mean
    FROM (SELECT hand_label, place, avg(value) AS mean FROM cells GROUP BY ALL)
    GROUP BY hand_label
)
SELECT point_id, hand_label AS nearest_label, list_distance(embedding::DOUBLE[], mean) AS distance
FROM embedded_points LEFT JOIN means ON true
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY distance, hand_label) = 1

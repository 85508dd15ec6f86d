-- uses: embedded_points
WITH latest AS (
    SELECT point_id, first(label ORDER BY labelled_at DESC, annotation_id DESC) AS hand_label
    FROM point_labels
    GROUP BY point_id
)
SELECT point_id, root_id, embedding, hand_label
FROM embedded_points JOIN latest USING (point_id)
WHERE hand_label IN (SELECT label FROM classifiers)

-- uses: snapped_boxes
WITH corners AS (
    SELECT
        box_id,
        [x_min / 8, y_min / 8, z_min / 40]::BIGINT[] AS voxel_min,
        [x_max / 8, y_max / 8, z_max / 40]::BIGINT[] AS voxel_max,
        [x_min, y_min, z_min] AS snapped_min,
        [x_max, y_max, z_max] AS snapped_max,
        x_min >= x_max OR y_min >= y_max OR z_min >= z_max AS is_flat
    FROM snapped_boxes
)
SELECT
    box_id, box_name, voxel_min, voxel_max, snapped_min, snapped_max,
    coalesce(is_flat, true) AS is_empty
FROM boxes LEFT JOIN corners USING (box_id)

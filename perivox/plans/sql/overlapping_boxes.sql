-- uses: snapped_boxes
WITH sized AS (
    SELECT *, (x_max - x_min) * (y_max - y_min) * (z_max - z_min) AS volume FROM snapped_boxes
), edges AS (
    SELECT
        a.box_id AS box_a,
        b.box_id AS box_b,
        least(a.x_max, b.x_max) - greatest(a.x_min, b.x_min) AS dx,
        least(a.y_max, b.y_max) - greatest(a.y_min, b.y_min) AS dy,
        least(a.z_max, b.z_max) - greatest(a.z_min, b.z_min) AS dz,
        least(a.volume, b.volume) AS smaller
    FROM sized a JOIN sized b ON a.box_id < b.box_id
)
SELECT box_a, box_b, dx * dy * dz AS overlap_nm3, dx * dy * dz / smaller AS share_of_smaller
FROM edges
WHERE dx > 0 AND dy > 0 AND dz > 0

-- uses: nodes_in_box
SELECT
    level2_id, box_id, root_id,
    list_distance([x, y, z], [(x_min + x_max) / 2, (y_min + y_max) / 2, (z_min + z_max) / 2])
        AS distance_nm
FROM nodes_in_box JOIN boxes USING (box_id)

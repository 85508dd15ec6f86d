-- uses: points_in_box
SELECT DISTINCT box_id, root_id FROM points_in_box

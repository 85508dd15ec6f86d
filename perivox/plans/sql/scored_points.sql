-- uses: points_in_box, point_matches, predict_posteriors
SELECT p.*, level2_id, distance_to_level2, s.* EXCLUDE (point_id, root_id)
FROM points_in_box p
JOIN point_matches USING (box_id, point_id)
JOIN predict_posteriors s USING (point_id)

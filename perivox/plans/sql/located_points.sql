-- uses: checked_points
SELECT point_id, root_id, x, y, z FROM checked_points WHERE version = 943 AND is_located

-- uses: checked_points
SELECT * EXCLUDE (version, is_embedded) FROM checked_points WHERE version = 943 AND is_embedded

-- uses: point_matches
SELECT * FROM point_matches WHERE distance_to_level2 <= 5000

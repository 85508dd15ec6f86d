SELECT
    box_id,
    box_id || '_point_features.csv' AS point_file,
    box_id || '_level2_features.csv' AS level2_file
FROM boxes

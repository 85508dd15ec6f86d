-- uses: volume_node_labels
SELECT * EXCLUDE (x, y, z, size_nm3, area_nm2) FROM volume_node_labels WHERE n_points IS NOT NULL

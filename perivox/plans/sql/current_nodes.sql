SELECT DISTINCT * EXCLUDE (version) FROM level2_nodes WHERE version = 1078

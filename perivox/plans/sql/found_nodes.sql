-- uses: nodes_in_box
SELECT * EXCLUDE (root_found) FROM nodes_in_box WHERE root_found

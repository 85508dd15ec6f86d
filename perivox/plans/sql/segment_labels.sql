-- uses: label_summary
SELECT box_id, level, node_id, label FROM label_summary

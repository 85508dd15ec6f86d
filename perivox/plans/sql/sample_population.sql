-- uses: label_summary
SELECT box_id, label, node_id FROM label_summary WHERE level = 'level6' AND label IS NOT NULL

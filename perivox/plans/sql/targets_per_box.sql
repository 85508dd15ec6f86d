-- uses: target_pairs
SELECT box_id, box_name, count(root_id) AS n_targets
FROM boxes LEFT JOIN target_pairs USING (box_id)
GROUP BY ALL

-- uses: target_pairs, load_target_files
SELECT box_id, root_id, false AS is_new, NULL::VARCHAR AS first_file FROM target_pairs
UNION ALL
SELECT box_id, root_id, true, min(file_path)
FROM load_target_files ANTI JOIN target_pairs USING (box_id, root_id)
WHERE accepted
GROUP BY box_id, root_id

SELECT DISTINCT box_id, root_id FROM box_targets WHERE box_id IS NOT NULL AND root_id IS NOT NULL

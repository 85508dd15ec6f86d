-- uses: targets_per_box, found_roots, nodes_in_box
WITH counted AS (
    SELECT
        box_id,
        n_targets,
        (SELECT count(*) FROM found_roots WHERE box_id = b.box_id) AS n_found,
        (
            SELECT count(*) FROM found_roots f ANTI JOIN nodes_in_box USING (box_id, root_id)
            WHERE f.box_id = b.box_id
        ) AS n_without_nodes
    FROM targets_per_box b
)
SELECT box_id, n_targets, n_found, n_targets - n_found AS n_missing, n_without_nodes FROM counted

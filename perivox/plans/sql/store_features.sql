-- uses: targets_per_box, points_in_box, labelled_nodes
SELECT
    *,
    (SELECT count(*) FROM points_in_box WHERE box_id = b.box_id) AS n_scored,
    (SELECT count(*) FROM labelled_nodes WHERE box_id = b.box_id) AS n_nodes,
    (SELECT count(pred_label) FROM labelled_nodes WHERE box_id = b.box_id) AS n_labelled
FROM targets_per_box b
